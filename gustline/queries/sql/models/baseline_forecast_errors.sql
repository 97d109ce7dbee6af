WITH train AS (SELECT * FROM labelled_examples WHERE split = 'train'),
usual AS (SELECT horizon_h, state, hour_of_day, avg(label_ms) AS usual_ms FROM train GROUP BY ALL),
overall AS (SELECT horizon_h, avg(label_ms) AS overall_ms FROM train GROUP BY ALL),
errors AS (
    SELECT horizon_h, unnest(['persistence', 'rolling_mean', 'climatology']) AS baseline,
        unnest([speed_ms, mean_24, coalesce(usual_ms, overall_ms)]) - label_ms AS e
    FROM labelled_examples
    JOIN overall USING (horizon_h)
    LEFT JOIN usual USING (horizon_h, state, hour_of_day)
    WHERE split = 'test'
)
SELECT baseline, horizon_h, count(*) AS test_count, sqrt(avg(e * e)) AS rmse_ms,
    avg(abs(e)) AS mae_ms, avg(e) AS bias_ms,
    row_number() OVER (PARTITION BY horizon_h ORDER BY round(rmse_ms, 6), baseline)::INT
        AS error_rank
FROM errors
GROUP BY baseline, horizon_h
