SELECT file_path, header_columns, fields
FROM archive_lines JOIN archive_headers USING (file_path)
WHERE line_no > 1 AND len(missing_core) = 0 AND quotes_close AND len(fields) = len(header_columns)
