-- Every non-empty line of every CSV file, numbered from 1, with its unquoted fields.
WITH files AS (
    SELECT file_path, regexp_replace(file_text, '^\x{FEFF}', '') AS unmarked,
        [line FOR line IN regexp_split_to_array(unmarked, '\r?\n') IF line <> ''] AS lines
    FROM archive_files
    WHERE file_path LIKE '%.csv'
), numbered AS (
    SELECT file_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files
)
SELECT *,
    len(regexp_extract_all(line, '"')) % 2 = 0 AS quotes_close,
    [
        replace(if(field SIMILAR TO '"([^"]|"")*"', field[2:-2], field), '""', '"')
        FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,])*)', 1)
    ] AS fields
FROM numbered
