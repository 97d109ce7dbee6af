SELECT * FROM latest_station_record WHERE latitude <> 0 AND longitude <> 0
