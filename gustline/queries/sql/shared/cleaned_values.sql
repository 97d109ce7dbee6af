-- One row per non-null measurement of silver.
SELECT state, measurement, value::DOUBLE AS value
FROM silver_build
UNPIVOT (value FOR measurement IN (
    wind_direction_deg, wind_speed_ms, temperature_c, dew_point_c,
    visibility_m, ceiling_height_m, sea_level_pressure_hpa
))
