SELECT station_id, observed_at, s.station_name, s.state, s.latitude, s.longitude, s.elevation_m
FROM decoded_reports JOIN station_master_build s USING (station_id)
