SELECT store_id, sale_date, net_sales AS actual, lag_1 AS naive, lag_7 AS seasonal_naive_7,
       roll_mean_7 AS rolling_mean_7
FROM store_series
WHERE row_no > n - 90
