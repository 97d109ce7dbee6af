SELECT row_number() OVER (ORDER BY count(*) DESC, state)::INT AS position,
    state, count(*) AS station_count
FROM station_master_build
GROUP BY state
QUALIFY position <= 25
