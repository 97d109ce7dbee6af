WITH classed AS (
    SELECT measurement,
        CASE
            WHEN value IS NULL THEN 'missing'
            WHEN flag NOT IN ('1', '5') THEN 'flag'
            WHEN NOT plausible THEN 'range'
            ELSE 'kept'
        END AS fate
    FROM judged_values
)
SELECT measurement, count(fate) AS total_count,
    count(*) FILTER (fate = 'missing') AS missing_count,
    count(*) FILTER (fate = 'flag') AS flag_rejected_count,
    count(*) FILTER (fate = 'range') AS out_of_range_count,
    count(*) FILTER (fate = 'kept') AS kept_count,
    kept_count / nullif(total_count, 0) AS kept_rate
FROM measurement_names LEFT JOIN classed USING (measurement)
GROUP BY measurement
