SELECT *
FROM observations
WHERE station IN (SELECT station_id FROM development_station_subset)
    AND date_text[:4] IN ('2018', '2019', '2020')
