SELECT * EXCLUDE (release, in_scope) REPLACE (nullif(station_name, '') AS station_name)
FROM chosen_stations
WHERE release = 'current' AND in_scope
