SELECT * FROM observations WHERE received_at < '2020-01-03 00:00:00+00' OR date_text LIKE '2019%'
