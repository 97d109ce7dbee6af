SELECT source_code, report_type, count(*) AS report_count, count(DISTINCT station) AS station_count,
    count(wind_speed_ms) AS wind_count,
    avg(if(COLUMNS('^(call_sign|aa1|cn1|ct1|ga1|ka1|ob1|rem)$') <> '', 1, 0)) AS '\1_rate'
FROM decoded_reports
GROUP BY source_code, report_type
