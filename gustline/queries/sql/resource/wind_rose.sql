WITH sectors AS (
    SELECT station_id,
        CASE
            WHEN wind_speed_ms = 0 THEN 'CALM'
            WHEN wind_direction_deg IS NULL THEN 'UNKNOWN'
            ELSE ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][
                1 + round(wind_direction_deg / 45)::INT
            ]
        END AS sector,
        count(*) AS report_count, avg(wind_speed_ms) AS mean_speed_ms,
        sum(pow(wind_speed_ms, 3)) AS cubes
    FROM wind_report_potential
    GROUP BY ALL
)
SELECT station_id, sector, report_count, report_count / sum(report_count) OVER station AS frequency,
    mean_speed_ms, cubes / nullif(sum(cubes) OVER station, 0) AS energy_share
FROM sectors
WINDOW station AS (PARTITION BY station_id)
