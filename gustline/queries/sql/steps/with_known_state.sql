SELECT * FROM latest_station_record WHERE state <> ''
