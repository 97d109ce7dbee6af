WITH ranked AS (
    SELECT station_id, state, latitude, longitude,
        row_number() OVER (PARTITION BY state ORDER BY md5(station_id), station_id)::INT
            AS state_rank
    FROM in_states_and_years
)
SELECT *, row_number() OVER (ORDER BY state_rank, state)::INT AS position
FROM ranked
QUALIFY position <= 150
