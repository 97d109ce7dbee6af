-- reading raw_reports as backfilled_reports
SELECT * FROM wind_station_daily
