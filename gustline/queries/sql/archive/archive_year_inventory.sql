SELECT path_year, count(*) AS file_count,
    count(DISTINCT split(file_path, '/')[-1]) AS station_count,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(DISTINCT header_columns) FILTER (len(header_columns) > 0) AS layout_count
FROM archive_headers
WHERE path_year IS NOT NULL
GROUP BY path_year
