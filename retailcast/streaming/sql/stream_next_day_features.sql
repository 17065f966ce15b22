SELECT store_id, next_date,
       s[-1] AS lag_1, s[-7] AS lag_7, s[-14] AS lag_14, s[-28] AS lag_28,
       if(len(s) >= 7, list_avg(s[-7:]), NULL) AS roll_mean_7,
       if(len(s) >= 28, list_avg(s[-28:]), NULL) AS roll_mean_28,
       if(len(s) >= 7, list_stddev_samp(s[-7:]), NULL) AS roll_std_7
FROM (SELECT store_id, max(sale_date) + 1 AS next_date,
             list(coalesce(store_net_sales, 0) ORDER BY sale_date) AS s
      FROM latest_messages
      GROUP BY store_id)
