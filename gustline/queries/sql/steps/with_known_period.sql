SELECT * FROM latest_station_record WHERE begin_year IS NOT NULL AND end_year IS NOT NULL
