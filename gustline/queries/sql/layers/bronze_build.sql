SELECT station_id, observed_at, year, source_code, latitude, longitude, elevation, station_name,
    report_type, quality_control, wind_direction_deg, wind_direction_qc, wind_type, wind_speed_ms,
    wind_speed_qc, temperature_c, temperature_qc, dew_point_c, dew_point_qc, visibility_m,
    visibility_qc, ceiling_height_m, ceiling_qc, sea_level_pressure_hpa, pressure_qc
FROM decoded_reports
