WITH released AS (
    SELECT * EXCLUDE (release, in_scope) REPLACE (nullif(station_name, '') AS station_name)
    FROM chosen_stations
    WHERE release = 'next' AND in_scope
), kept AS (
    SELECT n.*, list_filter([
        if(n.station_name IS DISTINCT FROM o.station_name, 'station_name', NULL),
        if(n.country_code IS DISTINCT FROM o.country_code, 'country_code', NULL),
        if(n.state IS DISTINCT FROM o.state, 'state', NULL),
        if(n.latitude IS DISTINCT FROM o.latitude, 'latitude', NULL),
        if(n.longitude IS DISTINCT FROM o.longitude, 'longitude', NULL),
        if(n.elevation_m IS DISTINCT FROM o.elevation_m, 'elevation_m', NULL),
        if(n.begin_date IS DISTINCT FROM o.begin_date, 'begin_date', NULL),
        if(n.end_date IS DISTINCT FROM o.end_date, 'end_date', NULL),
        if(n.begin_year IS DISTINCT FROM o.begin_year, 'begin_year', NULL),
        if(n.end_year IS DISTINCT FROM o.end_year, 'end_year', NULL)
    ], lambda name: name IS NOT NULL) AS differing
    FROM released n JOIN station_master_build o USING (station_id)
)
SELECT * EXCLUDE (differing), if(len(differing) = 0, 'unchanged', 'changed') AS change_type,
    differing AS changed_columns
FROM kept
UNION ALL
SELECT *, 'added', [] FROM released ANTI JOIN station_master_build USING (station_id)
UNION ALL
SELECT *, 'removed', [] FROM station_master_build ANTI JOIN released USING (station_id)
