SELECT h.station_id, h.hour_start, h.mean_speed_ms,
    a.mean_speed_ms AS lag_1, b.mean_speed_ms AS lag_24
FROM wind_station_hourly h
LEFT JOIN wind_station_hourly a
    ON a.station_id = h.station_id AND a.hour_start = h.hour_start - INTERVAL 1 HOUR
LEFT JOIN wind_station_hourly b
    ON b.station_id = h.station_id AND b.hour_start = h.hour_start - INTERVAL 24 HOUR
