SELECT state, season, hour_of_day, count(*) AS hour_count,
    count(DISTINCT station_id) AS station_count, avg(h.mean_speed_ms) AS mean_speed_ms,
    stddev_samp(h.mean_speed_ms) AS std_speed_ms, avg(mean_potential_wm2) AS mean_potential_wm2
FROM wind_station_hourly h JOIN calendar_features USING (station_id, hour_start)
GROUP BY ALL
