SELECT min(begin_year) AS earliest_year, max(end_year) AS latest_year FROM station_master_build
