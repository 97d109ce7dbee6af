SELECT * EXCLUDE (m) REPLACE (
    if(m.direction.flag IN ('1', '5') AND m.direction.plausible, m.direction.value, NULL)
        AS wind_direction_deg,
    if(m.speed.flag IN ('1', '5') AND m.speed.plausible, m.speed.value, NULL) AS wind_speed_ms,
    if(m.temperature.flag IN ('1', '5') AND m.temperature.plausible, m.temperature.value, NULL)
        AS temperature_c,
    if(m.dew_point.flag IN ('1', '5') AND m.dew_point.plausible, m.dew_point.value, NULL)
        AS dew_point_c,
    if(m.visibility.flag IN ('1', '5') AND m.visibility.plausible, m.visibility.value, NULL)
        AS visibility_m,
    if(m.ceiling.flag IN ('1', '5') AND m.ceiling.plausible, m.ceiling.value, NULL)
        AS ceiling_height_m,
    if(m.pressure.flag IN ('1', '5') AND m.pressure.plausible, m.pressure.value, NULL)
        AS sea_level_pressure_hpa
)
FROM judged_reports
