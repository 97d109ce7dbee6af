WITH weighed AS (
    SELECT *, temperature_c + 273.15 AS kelvin,
        100 * sea_level_pressure_hpa * exp(-9.80665 * elevation_m / (287.05 * kelvin))
            / (287.05 * kelvin) AS density
    FROM wind_station_hourly JOIN station_master_build USING (station_id)
    WHERE elevation_m BETWEEN -100 AND 5000
)
SELECT station_id, date_trunc('month', hour_start)::DATE AS month_start, count(*) AS hour_count,
    avg(density) AS mean_density_kgm3, avg(mean_potential_wm2) AS standard_potential_wm2,
    avg(mean_potential_wm2 * density / 1.225) AS adjusted_potential_wm2
FROM weighed
WHERE density IS NOT NULL
GROUP BY ALL
