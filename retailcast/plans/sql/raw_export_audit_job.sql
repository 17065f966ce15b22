WITH split AS (
    SELECT file_id, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           [trim(if(regexp_full_match(field, ', *".*" *'),
                    replace(trim(field[2:], ' ')[2:-2], '""', '"'), field[2:]), ' ')
            FOR field IN regexp_extract_all(',' || line_text, ',( *"([^"]|"")*" *|[^,]*)')] AS fields
    FROM store_daily_csv WHERE line_text <> ''
), cells AS (
    SELECT file_id, is_header, len(fields)::INT AS n_columns, unnest(fields) AS cell,
           unnest(range(1, len(fields) + 1))::INT AS column_no,
           count(*) OVER (PARTITION BY file_id) - 1 AS n_lines
    FROM split
), marked AS (
    SELECT *, cell IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None') AS is_missing
    FROM cells
)
SELECT file_id, column_no, any_value(cell) FILTER (is_header) AS column_name, n_columns,
       count(*) - 1 AS n_rows, any_value(n_lines) - (count(*) - 1) AS n_malformed,
       count(*) FILTER (is_missing AND NOT is_header) AS n_missing,
       count(DISTINCT cell) FILTER (NOT is_missing AND NOT is_header) AS n_distinct
FROM marked
GROUP BY file_id, n_columns, column_no
HAVING bool_or(is_header)
