WITH turbine AS (
    SELECT *, mean_speed_ms * pow(8, 1 / 7) AS v,
        if(v > 25, 0, least(1, greatest(0, (pow(v, 3) - 27) / (1728 - 27)))) AS share
    FROM wind_station_hourly
)
SELECT station_id, date_trunc('month', hour_start)::DATE AS month_start, state,
    count(*) AS hour_count, avg(v) AS mean_hub_speed_ms, sum(share) AS full_load_hours,
    avg(share) AS capacity_factor
FROM turbine
GROUP BY ALL
