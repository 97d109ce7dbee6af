-- Every metadata row of both releases, typed.
WITH written AS (
    SELECT 'current' AS release, * FROM station_history
    UNION ALL BY NAME
    SELECT 'next' AS release, * FROM station_history_next
), stripped AS (
    SELECT usaf AS written_usaf, wban AS written_wban,
        CASE WHEN COLUMNS(*) NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')
            THEN regexp_replace(COLUMNS(*), '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')
        END
    FROM written
), parsed AS (
    SELECT * EXCLUDE (lat, lon, elev_m, begin_ymd, end_ymd),
        CASE WHEN COLUMNS('lat|lon|elev_m') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                AND isfinite(try_cast(COLUMNS('lat|lon|elev_m') AS DOUBLE))
            THEN try_cast(COLUMNS('lat|lon|elev_m') AS DOUBLE)
        END,
        CASE WHEN COLUMNS('_ymd') SIMILAR TO '\d{8}' AND COLUMNS('_ymd') >= '0001'
            THEN try_strptime(COLUMNS('_ymd'), '%Y%m%d')::DATE
        END
    FROM stripped
)
SELECT release, written_usaf, written_wban,
    usaf || wban AS station_id, station_name, ctry AS country_code, coalesce(state, '') AS state,
    lat AS latitude, lon AS longitude, elev_m AS elevation_m,
    begin_ymd AS begin_date, end_ymd AS end_date,
    year(begin_ymd)::INT AS begin_year, year(end_ymd)::INT AS end_year
FROM parsed
