WITH judged AS (
    SELECT *, list_filter([
        if(country_code IS DISTINCT FROM 'US', 'not_us', NULL),
        if(latitude = 0 OR longitude = 0, 'zero_coordinate', NULL),
        if(state IN ('AK', 'HI', 'PR', 'GU', 'VI', 'AS', 'MP'), 'excluded_state', NULL),
        if(latitude NOT BETWEEN 24.5 AND 49.5 OR longitude NOT BETWEEN -125 AND -66,
            'outside_box', NULL),
        if(state = '', 'unknown_state', NULL),
        if(begin_year IS NULL OR end_year IS NULL, 'unknown_period', NULL)
    ], lambda rule: rule IS NOT NULL) AS failed_rules
    FROM latest_station_record ANTI JOIN station_master_build USING (station_id)
)
SELECT station_id, country_code, state, failed_rules[1] AS first_rule, failed_rules FROM judged
