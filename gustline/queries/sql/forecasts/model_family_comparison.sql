WITH entries AS (
    SELECT *
    FROM verified_forecasts
    WHERE model_family IN ('linear', 'forest', 'boosted')
    QUALIFY model_version
        = max(model_version) OVER (PARTITION BY station_id, issue_time, horizon_h, model_family)
), contested AS (
    SELECT *, round(abs(error_ms), 6) = min(round(abs(error_ms), 6)) OVER same_case AS wins
    FROM entries
    WINDOW same_case AS (PARTITION BY station_id, issue_time, horizon_h)
    QUALIFY count(*) OVER same_case = 3
)
SELECT model_family, horizon_h, count(*) AS case_count, count(*) FILTER (wins) AS win_count,
    sqrt(avg(error_ms * error_ms)) AS rmse_ms, avg(abs(error_ms)) AS mae_ms,
    row_number() OVER (PARTITION BY horizon_h ORDER BY round(rmse_ms, 6), model_family)::INT
        AS error_rank
FROM contested
GROUP BY model_family, horizon_h
