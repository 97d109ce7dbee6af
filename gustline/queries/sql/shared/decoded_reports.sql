-- Raw reports beside their decoded time, measurements and flags.
WITH pieces AS (
    SELECT *,
        CASE WHEN len(split(wnd, ',')) = 5 THEN split(wnd, ',') END AS w,
        CASE WHEN len(split(tmp, ',')) = 2 THEN split(tmp, ',') END AS t,
        CASE WHEN len(split(dew, ',')) = 2 THEN split(dew, ',') END AS d,
        CASE WHEN len(split(vis, ',')) = 4 THEN split(vis, ',') END AS v,
        CASE WHEN len(split(cig, ',')) = 4 THEN split(cig, ',') END AS c,
        CASE WHEN len(split(slp, ',')) = 2 THEN split(slp, ',') END AS p
    FROM raw_reports
), numbers AS (
    SELECT *,
        CASE WHEN date_text SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                AND date_text >= '0001'
            THEN try_strptime(date_text, '%Y-%m-%dT%H:%M:%S')
        END AS observed_at,
        [
            CASE WHEN piece SIMILAR TO '[+-]?\d{1,9}' THEN try_cast(piece AS INT) END
            FOR piece IN [w[1], w[4], t[1], d[1], v[1], c[1], p[1]]
        ] AS n
    FROM pieces
)
SELECT * EXCLUDE (w, t, d, v, c, p, n), station AS station_id, year(observed_at)::INT AS year,
    nullif(n[1], 999) AS wind_direction_deg, w[2] AS wind_direction_qc, w[3] AS wind_type,
    nullif(n[2], 9999) / 10 AS wind_speed_ms, w[5] AS wind_speed_qc,
    nullif(n[3], 9999) / 10 AS temperature_c, t[2] AS temperature_qc,
    nullif(n[4], 9999) / 10 AS dew_point_c, d[2] AS dew_point_qc,
    nullif(n[5], 999999) AS visibility_m, v[2] AS visibility_qc,
    nullif(n[6], 99999) AS ceiling_height_m, c[2] AS ceiling_qc,
    nullif(n[7], 99999) / 10 AS sea_level_pressure_hpa, p[2] AS pressure_qc
FROM numbers
