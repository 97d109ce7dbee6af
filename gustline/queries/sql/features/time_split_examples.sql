SELECT station_id, issue_time, horizon_h, valid_time, state, split, speed_ms, label_ms
FROM labelled_examples
WHERE split IS NOT NULL
