WITH compared AS (
    SELECT station_id,
        CASE
            WHEN station_id IN (SELECT station_id FROM station_master_build) THEN 'master'
            WHEN s.station_id IS NOT NULL THEN 'out_of_scope'
            ELSE 'unlisted'
        END AS status,
        observed_at::DATE < begin_date OR observed_at::DATE > end_date AS outside,
        CASE WHEN isfinite(r.latitude) AND isfinite(r.longitude) THEN 6371 * acos(least(1,
            sin(radians(r.latitude)) * sin(radians(s.latitude))
            + cos(radians(r.latitude)) * cos(radians(s.latitude))
            * cos(radians(r.longitude - s.longitude))
        )) > 5 END AS displaced
    FROM decoded_reports r LEFT JOIN latest_station_record s USING (station_id)
)
SELECT station_id, status, count(*) AS report_count,
    if(status = 'unlisted', NULL, count(*) FILTER (outside)) AS outside_period_count,
    if(status = 'unlisted', NULL, count(*) FILTER (displaced)) AS displaced_count
FROM compared
GROUP BY station_id, status
