SELECT measurement, flag, coalesce(flag IN ('1', '5'), false) AS is_accepted,
    count(*) AS report_count, count(*) - count(value) AS missing_count,
    count(*) FILTER (NOT plausible) AS out_of_range_count
FROM judged_values
GROUP BY measurement, flag
