SELECT station, date_text, slp, sea_level_pressure_hpa, pressure_qc FROM decoded_reports
