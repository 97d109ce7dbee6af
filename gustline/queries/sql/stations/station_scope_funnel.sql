WITH located AS (SELECT * FROM in_country INTERSECT SELECT * FROM with_valid_coordinates),
mainland AS (SELECT * FROM located INTERSECT SELECT * FROM outside_states),
boxed AS (SELECT * FROM mainland INTERSECT SELECT * FROM in_bounding_box),
described AS (
    SELECT * FROM boxed
    INTERSECT SELECT * FROM with_known_state
    INTERSECT SELECT * FROM with_known_period
)
SELECT 1 AS step_no, 'total_metadata_stations' AS step, count(*) AS station_count,
    NULL::BOOLEAN AS matches_master
FROM latest_station_record
UNION ALL SELECT 2, 'us_stations', count(*), NULL FROM in_country
UNION ALL SELECT 3, 'valid_coordinate_us_stations', count(*), NULL FROM located
UNION ALL SELECT 4, 'after_excluding_ak_hi_territories', count(*), NULL FROM mainland
UNION ALL SELECT 5, 'contiguous_us_stations', count(*), NULL FROM boxed
UNION ALL
SELECT 6, 'final_station_master', count(*), count(*) = (SELECT count(*) FROM station_master_build)
FROM described
