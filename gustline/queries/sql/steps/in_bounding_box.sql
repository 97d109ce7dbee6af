SELECT *
FROM latest_station_record
WHERE latitude BETWEEN 24.5 AND 49.5 AND longitude BETWEEN -125 AND -66
