WITH reach AS (SELECT *, unnest(range(24)) AS age FROM wind_station_hourly)
SELECT h.station_id, h.hour_start, h.mean_speed_ms,
    avg(past.mean_speed_ms) FILTER (age < 6) AS mean_6,
    stddev_samp(past.mean_speed_ms) FILTER (age < 6) AS std_6,
    avg(past.mean_speed_ms) AS mean_24,
    stddev_samp(past.mean_speed_ms) AS std_24
FROM reach h
JOIN wind_station_hourly past
    ON past.station_id = h.station_id AND past.hour_start = h.hour_start - to_hours(age)
GROUP BY ALL
