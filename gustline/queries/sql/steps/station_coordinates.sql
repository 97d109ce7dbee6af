SELECT station_id, latitude, longitude, elevation_m FROM station_releases WHERE release = 'current'
