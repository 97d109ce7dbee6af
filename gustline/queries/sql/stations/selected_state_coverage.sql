SELECT state, count(*) AS station_count,
    count(*) FILTER (begin_year <= 2025 AND end_year >= 1995) AS project_window_count,
    count(*) FILTER (begin_year <= 2020 AND end_year >= 2018) AS development_window_count
FROM station_master_build
WHERE state IN ('CA', 'TX', 'MN', 'FL')
GROUP BY state
