SELECT row_number() OVER (ORDER BY station_id)::INT AS position, *
FROM station_master_build
QUALIFY position <= 10
