WITH targets AS (
    SELECT *, unnest([24, 48, 72]) AS horizon_h, unnest([target_24, target_48, target_72]) AS target
    FROM (SELECT * FROM feature_table_build UNION ALL BY NAME SELECT NULL AS station_id)
)
SELECT feature, horizon_h, count(target) AS labelled_count, count(value + target) AS pair_count,
    CASE WHEN count(DISTINCT round(value, 6)) FILTER (target IS NOT NULL) > 1
            AND count(DISTINCT round(target, 6)) FILTER (value IS NOT NULL) > 1
        THEN corr(value, target)
    END AS correlation
FROM targets
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    speed_ms, lag_1, lag_24, mean_6, std_6, mean_24, std_24, temperature_c, dew_point_c,
    sea_level_pressure_hpa, latitude, longitude, elevation_m
))
GROUP BY feature, horizon_h
