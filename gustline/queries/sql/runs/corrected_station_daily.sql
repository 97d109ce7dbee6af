-- reading silver_build as corrected_reports
SELECT * REPLACE (coalesce(hour_count, 0) AS hour_count, coalesce(report_count, 0) AS report_count)
FROM (SELECT DISTINCT station_id, observed_at::DATE AS obs_date, state, year FROM corrected_reports)
LEFT JOIN wind_station_daily USING (station_id, obs_date, state, year)
