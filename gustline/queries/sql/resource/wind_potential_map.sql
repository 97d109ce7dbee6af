WITH station_seasons AS (
    SELECT station_id, season, count(*) AS observed_hours, avg(h.mean_speed_ms) AS speed,
        avg(mean_potential_wm2) AS potential
    FROM wind_station_hourly h JOIN calendar_features USING (station_id, hour_start)
    GROUP BY ALL
)
SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, season,
    count(*) AS station_count, sum(observed_hours)::BIGINT AS hour_count,
    avg(speed) AS mean_speed_ms, avg(potential) AS mean_potential_wm2
FROM station_seasons JOIN station_master_build USING (station_id)
GROUP BY ALL
