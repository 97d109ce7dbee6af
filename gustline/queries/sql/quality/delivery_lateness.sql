WITH delayed AS (
    SELECT *, (epoch_us(received_at) - epoch_us(observed_at)) / 3600e6 AS delay_h
    FROM decoded_reports
)
SELECT timezone('UTC', received_at)::DATE AS delivery_date, count(*) AS report_count,
    count(*) FILTER (observed_at IS NULL) AS undated_count,
    count(*) FILTER (delay_h > 48) AS late_count,
    count(DISTINCT (station, observed_at::DATE)) FILTER (delay_h > 48) AS reopened_day_count,
    max(delay_h) AS max_delay_h
FROM delayed
GROUP BY ALL
