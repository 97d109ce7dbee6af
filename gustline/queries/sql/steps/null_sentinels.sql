SELECT * REPLACE (
    (wind_speed_ms * 10)::INT AS wind_speed_ms,
    (temperature_c * 10)::INT AS temperature_c,
    (dew_point_c * 10)::INT AS dew_point_c,
    (sea_level_pressure_hpa * 10)::INT AS sea_level_pressure_hpa
)
FROM standard_units
