SELECT station_id, station_name, country_code, state FROM station_releases WHERE release = 'current'
