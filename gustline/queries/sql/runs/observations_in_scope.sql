SELECT station, date_text, source_code, latitude, longitude, elevation, station_name, report_type,
    quality_control, wnd, cig, vis, tmp, dew, slp
FROM decoded_reports
WHERE year BETWEEN 2018 AND 2020 AND station IN (SELECT station_id FROM in_states_and_years)
