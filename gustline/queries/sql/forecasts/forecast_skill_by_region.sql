SELECT model_version, horizon_h, f.state, date_trunc('month', valid_time)::DATE AS month_start,
    count(*) AS case_count, sqrt(avg(error_ms * error_ms)) AS rmse_ms,
    sqrt(avg(pow(h.mean_speed_ms - observed_ms, 2))) AS persistence_rmse_ms,
    if(persistence_rmse_ms < 1e-6, NULL, 1 - rmse_ms / persistence_rmse_ms) AS skill
FROM verified_forecasts f
JOIN wind_station_hourly h ON h.station_id = f.station_id AND h.hour_start = f.issue_time
GROUP BY model_version, horizon_h, f.state, month_start
