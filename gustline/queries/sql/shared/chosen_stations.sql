-- One row per release and station, and whether it belongs in the master.
SELECT * EXCLUDE (written_usaf, written_wban),
    coalesce(
        country_code = 'US' AND latitude <> 0 AND longitude <> 0
        AND state NOT IN ('AK', 'HI', 'PR', 'GU', 'VI', 'AS', 'MP', '')
        AND latitude BETWEEN 24.5 AND 49.5 AND longitude BETWEEN -125 AND -66
        AND begin_year IS NOT NULL AND end_year IS NOT NULL,
        false
    ) AS in_scope
FROM station_releases
WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY release, station_id
    ORDER BY end_year DESC, begin_year, station_name, country_code, state,
        latitude, longitude, elevation_m, begin_date, end_date
) = 1
