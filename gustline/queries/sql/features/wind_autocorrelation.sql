WITH lagged AS (SELECT *, unnest([1, 2, 3, 6, 12, 24, 48, 72]) AS lag_h FROM wind_station_hourly)
SELECT h.state, lag_h, count(*) AS pair_count, count(DISTINCT h.station_id) AS station_count,
    CASE WHEN count(DISTINCT round(h.mean_speed_ms, 6)) > 1
            AND count(DISTINCT round(past.mean_speed_ms, 6)) > 1
        THEN corr(past.mean_speed_ms, h.mean_speed_ms)
    END AS correlation
FROM lagged h
JOIN wind_station_hourly past
    ON past.station_id = h.station_id AND past.hour_start = h.hour_start - to_hours(lag_h)
GROUP BY h.state, lag_h
