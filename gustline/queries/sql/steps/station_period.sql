SELECT station_id, begin_date, end_date, begin_year, end_year
FROM station_releases
WHERE release = 'current'
