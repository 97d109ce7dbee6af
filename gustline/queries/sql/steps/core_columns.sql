SELECT station, date_text, source_code, latitude, longitude, elevation, station_name, report_type,
    quality_control, wnd, cig, vis, tmp, dew, slp
FROM raw_reports
