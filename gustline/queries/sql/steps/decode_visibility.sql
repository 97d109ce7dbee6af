SELECT station, date_text, vis, visibility_m, visibility_qc FROM decoded_reports
