WITH numbers AS (
    SELECT check_name, 'all' AS subject, num_value
    FROM (SELECT count(*) AS row_count, 14::BIGINT AS column_count,
                 count(DISTINCT sale_date) AS distinct_dates,
                 count(DISTINCT store_id) AS distinct_stores,
                 count(*) - count(DISTINCT (store_id, sale_date)) AS duplicate_keys
          FROM reports)
    UNPIVOT (num_value FOR check_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'missing_values', subject, num_value
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM reports)
    UNPIVOT (num_value FOR subject IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales_summary', unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
           unnest([count(x), avg(x), stddev(x), min(x), quantile_cont(x, 0.25),
                   quantile_cont(x, 0.5), quantile_cont(x, 0.75), max(x)])
    FROM (SELECT store_net_sales AS x FROM reports)
    UNION ALL
    SELECT 'missing_dates', store_id::VARCHAR,
           (SELECT count(DISTINCT sale_date) FROM reports) - count(DISTINCT sale_date) AS n_missing
    FROM reports
    WHERE store_id IS NOT NULL
    GROUP BY store_id
    HAVING n_missing > 0
)
SELECT *, NULL::DATE AS date_value FROM numbers
UNION ALL SELECT 'first_date', 'all', NULL, min(sale_date) FROM reports
UNION ALL SELECT 'last_date', 'all', NULL, max(sale_date) FROM reports
