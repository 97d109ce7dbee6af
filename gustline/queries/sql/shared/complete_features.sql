-- The feature rows that a model can score.
SELECT *,
    sin(2 * pi() * hour_of_day / 24) AS hour_sin,
    cos(2 * pi() * hour_of_day / 24) AS hour_cos,
    sin(2 * pi() * dayofyear(issue_time) / 365.25) AS year_sin,
    cos(2 * pi() * dayofyear(issue_time) / 365.25) AS year_cos
FROM feature_table_build
WHERE lag_1 + lag_24 + std_6 + std_24 + temperature_c + dew_point_c + sea_level_pressure_hpa
    IS NOT NULL
