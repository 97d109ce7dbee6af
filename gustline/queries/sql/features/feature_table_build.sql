SELECT station_id, hour_start AS issue_time, year, s.state, latitude, longitude, elevation_m,
    h.mean_speed_ms AS speed_ms, temperature_c, dew_point_c, sea_level_pressure_hpa, lag_1, lag_24,
    mean_6, std_6, mean_24, std_24, hour_of_day, day_of_week, season,
    target_24, target_48, target_72
FROM wind_station_hourly h
JOIN station_master_build s USING (station_id)
JOIN lag_features USING (station_id, hour_start)
JOIN rolling_features USING (station_id, hour_start)
JOIN calendar_features USING (station_id, hour_start)
JOIN forecast_targets USING (station_id, hour_start)
