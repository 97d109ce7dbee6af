WITH expected AS (
    SELECT station_id, state,
        unnest(generate_series(greatest(begin_year, 1995), least(end_year, 2025)))::INT AS year
    FROM station_master_build
)
SELECT state, year, count(*) AS expected_count,
    count(*) FILTER (file_text <> '') AS present_count,
    count(*) FILTER (file_text = '') AS empty_count,
    count(*) FILTER (file_text IS NULL) AS missing_count
FROM expected LEFT JOIN archive_files ON file_path = year || '/' || station_id || '.csv'
GROUP BY state, year
