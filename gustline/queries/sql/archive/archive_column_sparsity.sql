WITH optional AS (
    SELECT DISTINCT file_path, unnest(extra_columns) AS column_name
    FROM archive_headers
    WHERE len(missing_core) = 0
)
SELECT column_name, count(DISTINCT file_path) AS file_count, count(fields) AS present_count,
    count(*) FILTER (fields[list_position(header_columns, column_name)] <> '') AS filled_count,
    filled_count / (SELECT nullif(count(*), 0) FROM well_formed_lines) AS fill_rate
FROM optional LEFT JOIN well_formed_lines USING (file_path)
GROUP BY column_name
