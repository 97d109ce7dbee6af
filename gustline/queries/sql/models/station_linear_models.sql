WITH fitted AS (
    SELECT station_id, horizon_h, count(*) AS train_count,
        covar_pop(label_ms, speed_ms) / var_pop(speed_ms) AS slope,
        avg(label_ms) - slope * avg(speed_ms) AS intercept
    FROM time_split_examples
    WHERE split = 'train'
    GROUP BY station_id, horizon_h
    HAVING count(*) >= 48 AND max(speed_ms) - min(speed_ms) > 0.001
), errors AS (
    SELECT *, if(split = 'test', greatest(0, intercept + slope * speed_ms) - label_ms, NULL) AS e
    FROM fitted JOIN time_split_examples USING (station_id, horizon_h)
)
SELECT station_id, horizon_h, train_count, count(e) AS test_count, slope, intercept,
    sqrt(avg(e * e)) AS test_rmse_ms, avg(abs(e)) AS test_mae_ms
FROM errors
GROUP BY ALL
