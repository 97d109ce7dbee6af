SELECT file_path, strlen(file_text) AS size_bytes FROM archive_files WHERE file_path LIKE '%.csv'
