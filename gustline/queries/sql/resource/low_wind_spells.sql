WITH low_hours AS (
    SELECT state, hour_start, count(*) AS reporting, avg(mean_speed_ms) AS speed,
        hour_start - to_hours(row_number() OVER (PARTITION BY state ORDER BY hour_start)) AS run
    FROM wind_station_hourly
    GROUP BY state, hour_start
    HAVING round(speed, 6) < 3
)
SELECT state, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hour_count,
    min(reporting) AS min_station_count, avg(speed) AS mean_speed_ms
FROM low_hours
GROUP BY state, run
HAVING count(*) >= 12
