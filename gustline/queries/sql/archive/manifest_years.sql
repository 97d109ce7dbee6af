SELECT DISTINCT path_year FROM archive_headers WHERE path_year IS NOT NULL
