WITH fields AS (
    SELECT station, date_text, received_at, observed_at,
        unnest(['date_text', 'wnd', 'cig', 'vis', 'tmp', 'dew', 'slp']) AS field,
        unnest([date_text, wnd, cig, vis, tmp, dew, slp]) AS raw_value,
        unnest([NULL, 5, 4, 4, 2, 2, 2]) AS piece_count
    FROM decoded_reports
)
SELECT station, date_text, timezone('UTC', received_at) AS received_at, field,
    CASE
        WHEN coalesce(raw_value, '') = '' THEN 'missing'
        WHEN field = 'date_text' THEN if(observed_at IS NULL, 'bad_time', NULL)
        WHEN len(split(raw_value, ',')) <> piece_count THEN 'wrong_shape'
        WHEN split(raw_value, ',')[1] NOT SIMILAR TO '[+-]?\d{1,9}' THEN 'bad_number'
        WHEN field = 'wnd' AND split(raw_value, ',')[4] NOT SIMILAR TO '[+-]?\d{1,9}'
            THEN 'bad_number'
    END AS reason,
    raw_value
FROM fields
WHERE reason IS NOT NULL
