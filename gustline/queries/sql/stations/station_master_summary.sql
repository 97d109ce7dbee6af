WITH listed AS (SELECT unnest(['latitude', 'longitude', 'begin_year', 'end_year']) AS column_name),
measured AS (
    SELECT column_name, value::DOUBLE AS value
    FROM station_master_build
    UNPIVOT (value FOR column_name IN (latitude, longitude, begin_year, end_year))
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM listed LEFT JOIN measured USING (column_name)
GROUP BY column_name
