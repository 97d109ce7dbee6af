SELECT station_id, hour_start::DATE AS obs_date, state, year, count(*) AS hour_count,
    sum(report_count)::BIGINT AS report_count, avg(mean_speed_ms) AS mean_speed_ms,
    min(min_speed_ms) AS min_speed_ms, max(max_speed_ms) AS max_speed_ms,
    avg(mean_potential_wm2) AS mean_potential_wm2
FROM wind_station_hourly
GROUP BY ALL
