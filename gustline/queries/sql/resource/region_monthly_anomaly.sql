SELECT m.state, m.month_start, m.mean_potential_wm2,
    avg(other.mean_potential_wm2) AS normal_potential_wm2, count(*) AS normal_year_count,
    m.mean_potential_wm2 / nullif(normal_potential_wm2, 0) AS wind_index,
    m.mean_potential_wm2
        / nullif(max(other.mean_potential_wm2) FILTER (other.year = m.year - 1), 0)
        AS prior_year_ratio
FROM wind_region_monthly m
JOIN wind_region_monthly other
    ON other.state = m.state AND month(other.month_start) = month(m.month_start)
GROUP BY m.state, m.month_start, m.mean_potential_wm2
