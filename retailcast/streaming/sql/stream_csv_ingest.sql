SELECT sale_date, count(*) AS n_rows, count(*) - count(sales) AS n_missing_sales,
       coalesce(sum(sales), 0) AS net_sales
FROM (
    SELECT *, if(regexp_full_match(fields[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
                 try_cast(fields[3] AS DOUBLE), NULL) AS sales
    FROM export_lines
)
WHERE line_status = 'ok'
GROUP BY sale_date
