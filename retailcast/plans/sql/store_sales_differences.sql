SELECT store_id, sale_date, net_sales, net_sales - lag_1 AS diff_1, net_sales - lag_7 AS diff_7
FROM store_series
WHERE row_no > 1
