SELECT model_version, horizon_h, f.model_family, count(*) AS forecast_count,
    count(error_ms) AS verified_count, sqrt(avg(error_ms * error_ms)) AS rmse_ms,
    avg(abs(error_ms)) AS mae_ms, avg(error_ms) AS bias_ms
FROM forecast_version_publish f
LEFT JOIN verified_forecasts USING (station_id, model_version, issue_time, horizon_h)
GROUP BY ALL
