WITH core AS (
    SELECT [
        'STATION', 'DATE', 'SOURCE', 'LATITUDE', 'LONGITUDE', 'ELEVATION', 'NAME', 'REPORT_TYPE',
        'QUALITY_CONTROL', 'WND', 'CIG', 'VIS', 'TMP', 'DEW', 'SLP'
    ] AS core_names
), contents AS (
    SELECT file_path, arg_min(fields, line_no) AS header, count(*) - 1 AS data_lines
    FROM archive_lines
    GROUP BY file_path
), files AS (
    SELECT *, coalesce(header, []) AS header_columns, (SELECT core_names FROM core) AS core_names
    FROM file_manifest LEFT JOIN contents USING (file_path)
)
SELECT file_path, nullif(regexp_extract(file_path, '19\d\d|20\d\d'), '') AS path_year, size_bytes,
    header_columns,
    [name FOR name IN core_names IF NOT list_contains(header_columns, name)] AS missing_core,
    [name FOR name IN header_columns IF NOT list_contains(core_names, name)] AS extra_columns,
    least(coalesce(data_lines, 0), 20)::INT AS sample_row_count
FROM files
