WITH screened AS (
    SELECT *, CASE WHEN store_id IS NULL OR sale_date IS NULL THEN 'null_key'
                   WHEN store_net_sales IS NULL THEN 'missing_sales'
                   WHEN row_number() OVER (PARTITION BY reports) > 1 THEN 'exact_copy' END AS fault
    FROM reports
),
checked AS (
    SELECT *, coalesce(fault, if(count(*) OVER (PARTITION BY store_id, sale_date, fault) > 1,
                                 'key_conflict', 'clean')) AS verdict
    FROM screened
)
SELECT verdict, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores,
       coalesce(sum(store_net_sales), 0) AS net_sales
FROM checked
GROUP BY verdict
