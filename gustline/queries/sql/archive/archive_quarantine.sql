SELECT file_path,
    CASE
        WHEN line IS NULL THEN 'empty'
        WHEN len(missing_core) > 0 THEN if(line_no = 1, 'bad_header', NULL)
        WHEN line_no = 1 THEN NULL
        WHEN NOT quotes_close THEN 'bad_quotes'
        WHEN len(fields) <> len(header_columns) THEN 'wrong_field_count'
    END AS reason,
    line
FROM archive_headers LEFT JOIN archive_lines USING (file_path)
WHERE reason IS NOT NULL
