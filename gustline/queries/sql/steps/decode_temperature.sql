SELECT station, date_text, tmp, temperature_c, temperature_qc FROM decoded_reports
