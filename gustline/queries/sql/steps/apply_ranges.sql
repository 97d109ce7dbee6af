SELECT station_id, observed_at,
    if(m.direction.plausible, wind_direction_deg, NULL) AS wind_direction_deg,
    if(m.speed.plausible, wind_speed_ms, NULL) AS wind_speed_ms,
    if(m.temperature.plausible, temperature_c, NULL) AS temperature_c,
    if(m.dew_point.plausible, dew_point_c, NULL) AS dew_point_c,
    if(m.visibility.plausible, visibility_m, NULL) AS visibility_m,
    if(m.ceiling.plausible, ceiling_height_m, NULL) AS ceiling_height_m,
    if(m.pressure.plausible, sea_level_pressure_hpa, NULL) AS sea_level_pressure_hpa
FROM judged_reports
