SELECT state, date_trunc('month', obs_date)::DATE AS month_start, year,
    count(DISTINCT station_id) AS station_count, count(DISTINCT obs_date) AS day_count,
    count(*) AS station_day_count, avg(mean_speed_ms) AS mean_speed_ms,
    max(max_speed_ms) AS max_speed_ms, avg(mean_potential_wm2) AS mean_potential_wm2
FROM wind_station_daily
GROUP BY ALL
