SELECT station, date_text, cig, ceiling_height_m, ceiling_qc FROM decoded_reports
