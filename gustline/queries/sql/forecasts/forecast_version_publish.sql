SELECT station_id, model_version, timezone('UTC', f.issue_time) AS issue_time, horizon_h,
    model_family, timezone('UTC', f.issue_time) + to_hours(horizon_h) AS valid_time,
    greatest(0, f.predicted_ms) AS predicted_ms,
    0.5 * 1.225 * pow(greatest(0, f.predicted_ms), 3) AS predicted_potential_wm2,
    timezone('UTC', f.written_at) AS written_at
FROM issued_forecasts f JOIN model_versions USING (model_version)
WHERE horizon_h BETWEEN 24 AND 72 AND isfinite(f.predicted_ms)
QUALIFY row_number() OVER (
    PARTITION BY station_id, model_version, f.issue_time, horizon_h
    ORDER BY f.written_at DESC, f.predicted_ms DESC
) = 1
