SELECT * FROM latest_station_record WHERE state NOT IN ('AK', 'HI', 'PR', 'GU', 'VI', 'AS', 'MP')
