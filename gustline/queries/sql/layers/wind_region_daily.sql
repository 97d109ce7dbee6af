SELECT state, obs_date, year, count(*) AS station_count, sum(hour_count)::BIGINT AS hour_count,
    avg(mean_speed_ms) AS mean_speed_ms, max(max_speed_ms) AS max_speed_ms,
    avg(mean_potential_wm2) AS mean_potential_wm2
FROM wind_station_daily
GROUP BY ALL
