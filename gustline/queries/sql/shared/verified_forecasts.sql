SELECT f.*, h.state, h.mean_speed_ms AS observed_ms, f.predicted_ms - h.mean_speed_ms AS error_ms
FROM forecast_version_publish f
JOIN wind_station_hourly h ON h.station_id = f.station_id AND h.hour_start = f.valid_time
