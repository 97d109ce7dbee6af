WITH qualified AS (
    SELECT state, station_id, count(*) AS hour_count, avg(mean_speed_ms) AS mean_speed_ms,
        median(mean_speed_ms) AS median_speed_ms, avg(mean_potential_wm2) AS mean_potential_wm2
    FROM wind_station_hourly
    GROUP BY ALL
    HAVING count(*) >= 168
)
SELECT state, row_number() OVER ranking::INT AS position, * EXCLUDE (state)
FROM qualified
WINDOW ranking AS (PARTITION BY state ORDER BY round(mean_potential_wm2, 6) DESC, station_id)
QUALIFY position <= 10
