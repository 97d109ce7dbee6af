SELECT station, date_text, dew, dew_point_c, dew_point_qc FROM decoded_reports
