SELECT * FROM station_master_build WHERE begin_year <= 2025 AND end_year >= 1995
