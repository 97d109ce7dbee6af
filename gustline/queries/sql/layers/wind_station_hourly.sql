WITH usable AS (
    SELECT *, date_trunc('hour', observed_at) AS hour_start,
        sin(radians(wind_direction_deg)) AS east, cos(radians(wind_direction_deg)) AS north
    FROM silver_build
    WHERE wind_speed_ms IS NOT NULL
)
SELECT station_id, hour_start, state, year, count(*) AS report_count,
    avg(wind_speed_ms) AS mean_speed_ms, min(wind_speed_ms) AS min_speed_ms,
    max(wind_speed_ms) AS max_speed_ms,
    avg(0.5 * 1.225 * pow(wind_speed_ms, 3)) AS mean_potential_wm2,
    CASE WHEN sqrt(pow(sum(east), 2) + pow(sum(north), 2)) >= 1e-9
        THEN round((degrees(atan2(sum(east), sum(north))) + 360) % 360, 3) % 360
    END AS mean_direction_deg,
    avg(temperature_c) AS temperature_c, avg(dew_point_c) AS dew_point_c,
    avg(sea_level_pressure_hpa) AS sea_level_pressure_hpa, avg(visibility_m) AS visibility_m,
    avg(ceiling_height_m) AS ceiling_height_m
FROM usable
GROUP BY station_id, hour_start, state, year
