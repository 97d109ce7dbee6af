SELECT * FROM latest_station_record WHERE country_code = 'US'
