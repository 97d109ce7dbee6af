WITH times AS (
    SELECT DISTINCT station_id, year, observed_at FROM silver_build WHERE wind_speed_ms IS NOT NULL
), intervals AS (
    SELECT *, epoch(
        observed_at - lag(observed_at) OVER (PARTITION BY station_id, year ORDER BY observed_at)
    ) AS seconds
    FROM times
), covered AS (
    SELECT station_id, year, count(DISTINCT date_trunc('hour', observed_at)) AS covered_hours,
        count(DISTINCT observed_at::DATE) AS covered_days, median(seconds) AS median_interval_s
    FROM intervals
    GROUP BY ALL
), counted AS (
    SELECT station_id, year, state, count(*) AS report_count, count(wind_speed_ms) AS usable_count
    FROM silver_build
    GROUP BY ALL
)
SELECT counted.*, coalesce(covered_hours, 0) AS hour_count, coalesce(covered_days, 0) AS day_count,
    hour_count / date_diff('hour', make_date(year, 1, 1), make_date(year + 1, 1, 1))
        AS hour_coverage,
    median_interval_s
FROM counted LEFT JOIN covered USING (station_id, year)
