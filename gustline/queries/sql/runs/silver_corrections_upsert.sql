SELECT station_id, observed_at, report_type, state, wind_speed_ms, wind_direction_deg,
    temperature_c, dew_point_c, sea_level_pressure_hpa, visibility_m, ceiling_height_m,
    timezone('UTC', min(r.received_at) OVER report) AS first_received_at,
    timezone('UTC', r.received_at) AS received_at
FROM scoped_reports r
WINDOW report AS (PARTITION BY station_id, observed_at, report_type)
QUALIFY row_number() OVER (
    report ORDER BY r.received_at DESC, wind_speed_ms DESC, wind_direction_deg DESC,
        temperature_c DESC, dew_point_c DESC, sea_level_pressure_hpa DESC, visibility_m DESC,
        ceiling_height_m DESC
) = 1
