WITH listed AS (
    (SELECT 'top' AS list_name, * FROM store_levels WHERE n_values > 0 ORDER BY sales_rank LIMIT 5)
    UNION ALL
    (SELECT 'bottom', * FROM store_levels WHERE n_values > 0 ORDER BY sales_rank DESC LIMIT 5)
)
SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY sales_rank)::INT AS list_position,
       store_id, avg_store_sales, std_store_sales
FROM listed
