WITH report_keys AS (
    SELECT station, count(*) AS copies, count(DISTINCT [wnd, cig, vis, tmp, dew, slp]) AS versions
    FROM decoded_reports
    WHERE observed_at IS NOT NULL
    GROUP BY station, date_text, report_type
)
SELECT station AS station_id, sum(copies)::BIGINT AS report_count, count(*) AS key_count,
    (sum(copies) - sum(versions))::BIGINT AS repeat_count,
    count(*) FILTER (versions > 1) AS conflict_key_count, max(copies) AS max_copies
FROM report_keys
GROUP BY station
HAVING max(copies) > 1
