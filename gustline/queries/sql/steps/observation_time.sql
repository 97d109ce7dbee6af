SELECT station, date_text, observed_at, year FROM decoded_reports
