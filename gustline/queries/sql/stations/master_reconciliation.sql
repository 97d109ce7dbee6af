SELECT station_count AS stepwise_count,
    (SELECT count(*) FROM station_master_build) AS master_count, matches_master AS counts_match
FROM station_scope_funnel
WHERE step_no = 6
