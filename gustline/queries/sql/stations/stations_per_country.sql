SELECT row_number() OVER (ORDER BY count(*) DESC, country_code NULLS LAST)::INT AS position,
    country_code, count(*) AS station_count
FROM latest_station_record
GROUP BY country_code
QUALIFY position <= 10
