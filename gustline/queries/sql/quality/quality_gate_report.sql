WITH entries AS (
    SELECT file_path, reason IN ('empty', 'bad_header') AS refused, true AS rejected
    FROM archive_quarantine
    UNION ALL
    SELECT file_path, false, false FROM well_formed_lines
), checks (check_name, hit_count, total_count, bound, is_most) AS (
    SELECT 'master_stations', (SELECT count(*) FROM station_master_build), count(*), 0.0001, false
    FROM station_history
    UNION ALL
    SELECT 'quarantined_files', count(*) FILTER (refused), count(DISTINCT file_path), 0.5, true
    FROM entries
    UNION ALL
    SELECT 'quarantined_lines', count(*) FILTER (rejected), count(*), 0.5, true
    FROM entries WHERE NOT refused
    UNION ALL
    SELECT 'usable_wind', count(wind_speed_ms) FILTER (observed_at IS NOT NULL), count(*), 0.25,
        false
    FROM cleaned_reports
)
SELECT check_name, hit_count, total_count, hit_count / nullif(total_count, 0) AS share,
    bound::DOUBLE AS bound, coalesce(if(is_most, share <= bound, share >= bound), true) AS passed
FROM checks
