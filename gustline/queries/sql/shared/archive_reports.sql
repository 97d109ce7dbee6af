WITH picked AS (
    SELECT file_path,
        fields[list_position(header_columns, 'STATION')] AS station,
        fields[list_position(header_columns, 'DATE')] AS date_text,
        fields[list_position(header_columns, 'SOURCE')] AS source_code,
        fields[list_position(header_columns, 'LATITUDE')] AS latitude,
        fields[list_position(header_columns, 'LONGITUDE')] AS longitude,
        fields[list_position(header_columns, 'ELEVATION')] AS elevation,
        fields[list_position(header_columns, 'NAME')] AS station_name,
        fields[list_position(header_columns, 'REPORT_TYPE')] AS report_type,
        fields[list_position(header_columns, 'QUALITY_CONTROL')] AS quality_control,
        fields[list_position(header_columns, 'WND')] AS wnd,
        fields[list_position(header_columns, 'CIG')] AS cig,
        fields[list_position(header_columns, 'VIS')] AS vis,
        fields[list_position(header_columns, 'TMP')] AS tmp,
        fields[list_position(header_columns, 'DEW')] AS dew,
        fields[list_position(header_columns, 'SLP')] AS slp
    FROM well_formed_lines
), parsed AS (
    SELECT nullif(COLUMNS(*), ''), [
        CASE WHEN number SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                AND isfinite(try_cast(number AS DOUBLE))
            THEN try_cast(number AS DOUBLE)
        END
        FOR number IN [latitude, longitude, elevation]
    ] AS place
    FROM picked
)
SELECT * EXCLUDE (place)
    REPLACE (place[1] AS latitude, place[2] AS longitude, place[3] AS elevation)
FROM parsed
