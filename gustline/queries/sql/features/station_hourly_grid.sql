WITH axis AS (
    SELECT station_id,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM wind_station_hourly
    GROUP BY station_id
)
SELECT station_id, hour_start, h.report_count IS NOT NULL AS is_observed,
    coalesce(h.report_count, 0) AS report_count, mean_speed_ms, mean_potential_wm2
FROM axis LEFT JOIN wind_station_hourly h USING (station_id, hour_start)
