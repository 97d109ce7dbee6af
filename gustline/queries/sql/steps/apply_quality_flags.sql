SELECT station_id, observed_at,
    if(wind_direction_qc IN ('1', '5'), wind_direction_deg, NULL) AS wind_direction_deg,
    if(wind_speed_qc IN ('1', '5'), wind_speed_ms, NULL) AS wind_speed_ms,
    if(temperature_qc IN ('1', '5'), temperature_c, NULL) AS temperature_c,
    if(dew_point_qc IN ('1', '5'), dew_point_c, NULL) AS dew_point_c,
    if(visibility_qc IN ('1', '5'), visibility_m, NULL) AS visibility_m,
    if(ceiling_qc IN ('1', '5'), ceiling_height_m, NULL) AS ceiling_height_m,
    if(pressure_qc IN ('1', '5'), sea_level_pressure_hpa, NULL) AS sea_level_pressure_hpa
FROM decoded_reports
