SELECT *
FROM station_master_build
WHERE state IN ('CA', 'TX', 'MN', 'FL') AND begin_year <= 2020 AND end_year >= 2018
