WITH RECURSIVE links AS (
    SELECT a.station_id AS a, b.station_id AS b
    FROM station_master_build a
    JOIN station_master_build b ON b.latitude BETWEEN a.latitude - 0.003 AND a.latitude + 0.003
    WHERE 2 * 6371 * asin(sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    )) <= 0.3
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS station_id, min(b) AS site_id, count(*) AS site_size,
    min(begin_year) AS site_begin_year, max(end_year) AS site_end_year
FROM reached JOIN station_master_build s ON s.station_id = reached.b
GROUP BY a
