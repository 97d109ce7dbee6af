WITH gaps AS (
    SELECT station_id, hour_start + INTERVAL 1 HOUR AS gap_start,
        lead(hour_start) OVER (PARTITION BY station_id ORDER BY hour_start) AS gap_end, state
    FROM wind_station_hourly
)
SELECT *, date_diff('hour', gap_start, gap_end) AS missing_hours FROM gaps WHERE missing_hours >= 6
