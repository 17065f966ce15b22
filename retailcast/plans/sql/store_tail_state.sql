SELECT store_id, n AS n_rows, last_date, s AS recent_sales,
       s[-1] AS lag_1, s[-7] AS lag_7, s[-14] AS lag_14, s[-28] AS lag_28,
       if(len(s) >= 7, list_avg(s[-7:]), NULL) AS roll_mean_7,
       if(len(s) >= 28, list_avg(s[-28:]), NULL) AS roll_mean_28,
       if(len(s) >= 7, list_stddev_samp(s[-7:]), NULL) AS roll_std_7
FROM (SELECT store_id, n, max(sale_date) AS last_date, list(net_sales ORDER BY sale_date) AS s
      FROM usable_store_days
      WHERE row_no > n - 28
      GROUP BY store_id, n)
