WITH years AS (
    SELECT column_name, year
    FROM station_master_build UNPIVOT (year FOR column_name IN (begin_year, end_year))
), bins AS (
    SELECT column_name, unnest(range(30))::INT AS bin_no,
        min(year) - if(min(year) = max(year), 0.5, 0) AS lo,
        max(year) + if(min(year) = max(year), 0.5, 0) AS hi
    FROM years
    GROUP BY column_name
)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start,
    lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end,
    count(*) FILTER (
        30 * (year - lo) >= bin_no * (hi - lo)
        AND (30 * (year - lo) < (bin_no + 1) * (hi - lo) OR bin_no = 29)
    ) AS station_count
FROM bins JOIN years USING (column_name)
GROUP BY column_name, bin_no, lo, hi
