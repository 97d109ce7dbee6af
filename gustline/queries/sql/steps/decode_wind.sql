SELECT station, date_text, wnd,
    wind_direction_deg, wind_direction_qc, wind_type, wind_speed_ms, wind_speed_qc
FROM decoded_reports
