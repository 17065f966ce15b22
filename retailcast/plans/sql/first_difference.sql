SELECT sale_date, net_sales, net_sales - lag_1 AS diff_1 FROM chain_series WHERE row_no > 1
