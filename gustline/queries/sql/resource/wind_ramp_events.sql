WITH changes AS (
    SELECT h.*, round(h.mean_speed_ms - earlier.mean_speed_ms, 6) AS change,
        if(change > 0, 'up', 'down') AS direction
    FROM wind_station_hourly h
    JOIN wind_station_hourly earlier
        ON earlier.station_id = h.station_id AND earlier.hour_start = h.hour_start - INTERVAL 3 HOUR
), ramping AS (
    SELECT *, hour_start - to_hours(
        row_number() OVER (PARTITION BY station_id, direction ORDER BY hour_start)
    ) AS run
    FROM changes
    WHERE abs(change) >= 4
)
SELECT station_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, state, direction,
    count(*) AS hour_count, arg_max(change, abs(change)) AS peak_change_ms
FROM ramping
GROUP BY station_id, state, direction, run
