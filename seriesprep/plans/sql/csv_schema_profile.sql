-- The columns of each delivered file, with their inferred types.
WITH lines AS (
    SELECT file_id, station_id, received_at, row_no, raw_line,
        [
            if(trim(field) LIKE '"%"', trim(replace(trim(field)[2:-2], '""', '"')), trim(field))
            FOR field IN regexp_extract_all(',' || raw_line, ',( *"(?:[^"]|"")*"? *|[^,]*)', 1)
        ] AS fields
    FROM (
        SELECT *, unnest(texts) AS raw_line, generate_subscripts(texts, 1) - 1 AS row_no
        FROM (
            SELECT file_id, station_id, received_at,
                [
                    line FOR line IN regexp_split_to_array(ltrim(csv_text, chr(65279)), '\r?\n')
                    IF line <> ''
                ] AS texts
            FROM csv_uploads
        )
    )
),
headers AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM lines WHERE row_no = 0
),
cells AS (
    SELECT h.*, row_no, if(fields[column_no] NOT IN ('', 'NA', 'NaN'), fields[column_no], NULL) AS cell
    FROM headers h LEFT JOIN lines l ON l.file_id = h.file_id AND l.row_no > 0
)
SELECT file_id, column_no, column_name,
    CASE WHEN count(cell) = count(*) AND bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
        WHEN bool_or(NOT regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'string'
        ELSE 'double' END AS inferred_type,
    count(row_no) AS n_rows, count(row_no) - count(cell) AS n_missing
FROM cells
GROUP BY file_id, column_no, column_name
