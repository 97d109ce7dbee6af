-- reading raw_reports as archive_reports
WITH line_counts AS (
    SELECT file_path, count(*) - 1 AS data_lines FROM archive_lines GROUP BY file_path
), counted AS (
    SELECT file_path, len(header_columns) AS width, len(missing_core) = 0 AS accepted,
        coalesce(data_lines, 0) AS line_count,
        coalesce(data_lines, 0) - count(r.file_path) AS malformed,
        count(r.file_path) - count(observed_at) AS bad_date,
        count(*) FILTER (year <> path_year::INT) AS wrong_year,
        count(r.file_path) FILTER (station IS DISTINCT FROM split(file_path, '/')[-1][:-5])
            AS wrong_station
    FROM archive_headers
    LEFT JOIN line_counts USING (file_path)
    LEFT JOIN decoded_reports r USING (file_path)
    GROUP BY file_path, header_columns, missing_core, data_lines
)
SELECT file_path,
    CASE
        WHEN width = 0 THEN 'empty'
        WHEN NOT accepted THEN 'bad_header'
        WHEN line_count = 0 THEN 'no_rows'
        WHEN greatest(malformed, bad_date, wrong_year, wrong_station) > 0 THEN 'faulty'
        ELSE 'ok'
    END AS status,
    line_count,
    if(accepted, malformed, NULL) AS malformed_count,
    if(accepted, bad_date, NULL) AS bad_date_count,
    if(accepted, wrong_year, NULL) AS wrong_year_count,
    if(accepted, wrong_station, NULL) AS wrong_station_count
FROM counted
