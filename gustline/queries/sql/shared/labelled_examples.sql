WITH paired AS (
    SELECT *, unnest([24, 48, 72]) AS horizon_h,
        unnest([target_24, target_48, target_72]) AS label_ms
    FROM complete_features
)
SELECT *, issue_time + to_hours(horizon_h) AS valid_time,
    CASE WHEN valid_time < '2020-01-01' THEN 'train' WHEN issue_time >= '2020-01-01' THEN 'test'
    END AS split
FROM paired
WHERE label_ms IS NOT NULL
