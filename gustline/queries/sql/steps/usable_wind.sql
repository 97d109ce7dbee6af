SELECT station_id, observed_at, wind_direction_deg, wind_speed_ms, temperature_c, dew_point_c,
    visibility_m, ceiling_height_m, sea_level_pressure_hpa
FROM cleaned_reports
WHERE wind_speed_ms IS NOT NULL
