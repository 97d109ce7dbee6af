SELECT station, date_text, wind_direction_deg, wind_speed_ms, temperature_c, dew_point_c,
    visibility_m, ceiling_height_m, sea_level_pressure_hpa
FROM decoded_reports
