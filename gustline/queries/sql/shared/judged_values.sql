-- One row per report and measurement.
SELECT
    unnest([
        'wind_direction_deg', 'wind_speed_ms', 'temperature_c', 'dew_point_c',
        'visibility_m', 'ceiling_height_m', 'sea_level_pressure_hpa'
    ]) AS measurement,
    unnest(
        [m.direction, m.speed, m.temperature, m.dew_point, m.visibility, m.ceiling, m.pressure],
        recursive := true
    )
FROM judged_reports
