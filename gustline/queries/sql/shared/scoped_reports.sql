-- Silver, with the raw columns still attached.
SELECT r.* EXCLUDE (station_name, latitude, longitude),
    s.station_name, s.state, s.latitude, s.longitude, s.elevation_m
FROM cleaned_reports r
JOIN station_master_build s USING (station_id)
WHERE year BETWEEN 1995 AND 2025
