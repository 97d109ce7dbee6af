WITH reach AS (SELECT *, unnest(range(169)) AS age FROM wind_station_hourly)
SELECT h.station_id, h.hour_start AS issue_time,
    max(past.mean_speed_ms) FILTER (age = 48) AS lag_48,
    max(past.mean_speed_ms) FILTER (age = 72) AS lag_72,
    max(past.mean_speed_ms) FILTER (age = 168) AS lag_168,
    max(h.sea_level_pressure_hpa - past.sea_level_pressure_hpa) FILTER (age = 3)
        AS pressure_change_3,
    max(h.sea_level_pressure_hpa - past.sea_level_pressure_hpa) FILTER (age = 24)
        AS pressure_change_24,
    max(h.temperature_c - past.temperature_c) FILTER (age = 24) AS temperature_change_24,
    count(*) FILTER (age < 168) AS hours_168,
    avg(past.mean_speed_ms) FILTER (age < 168) AS mean_168,
    stddev_samp(past.mean_speed_ms) FILTER (age < 168) AS std_168,
    max(past.mean_speed_ms) FILTER (age < 168) AS max_168
FROM reach h
JOIN wind_station_hourly past
    ON past.station_id = h.station_id AND past.hour_start = h.hour_start - to_hours(age)
GROUP BY h.station_id, h.hour_start
