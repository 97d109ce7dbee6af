SELECT station_id, observed_at, state, wind_type, wind_direction_deg, wind_speed_ms,
    0.5 * 1.225 * pow(wind_speed_ms, 3) AS potential_wm2
FROM silver_build
WHERE wind_speed_ms IS NOT NULL
