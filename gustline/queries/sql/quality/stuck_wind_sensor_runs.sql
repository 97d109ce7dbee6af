WITH flat AS (
    SELECT *, hour_start - to_hours(
        row_number() OVER (PARTITION BY station_id, min_speed_ms ORDER BY hour_start)
    ) AS run
    FROM wind_station_hourly
    WHERE min_speed_ms = max_speed_ms AND min_speed_ms > 0
)
SELECT station_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
    count(*) AS hour_count, sum(report_count)::BIGINT AS report_count, min_speed_ms AS speed_ms
FROM flat
GROUP BY station_id, min_speed_ms, run
HAVING count(*) >= 8
