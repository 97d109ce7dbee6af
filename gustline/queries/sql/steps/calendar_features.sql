SELECT station_id, hour_start, mean_speed_ms, hour(hour_start)::INT AS hour_of_day,
    (isodow(hour_start) - 1)::INT AS day_of_week,
    CASE
        WHEN month(hour_start) IN (12, 1, 2) THEN 'DJF'
        WHEN month(hour_start) IN (3, 4, 5) THEN 'MAM'
        WHEN month(hour_start) IN (6, 7, 8) THEN 'JJA'
        ELSE 'SON'
    END AS season
FROM wind_station_hourly
