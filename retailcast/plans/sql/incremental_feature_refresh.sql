WITH merged AS (
    SELECT store_id, sale_date,
           if(message_id IS NULL, net_sales, coalesce(store_net_sales, 0)) AS net_sales
    FROM store_series FULL JOIN latest_messages USING (store_id, sale_date)
)
SELECT *, lag(net_sales, 1) OVER w AS lag_1, lag(net_sales, 7) OVER w AS lag_7,
       lag(net_sales, 14) OVER w AS lag_14, lag(net_sales, 28) OVER w AS lag_28,
       if(lag_7 IS NULL, NULL, avg(net_sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
           AS roll_mean_7,
       if(lag_28 IS NULL, NULL, avg(net_sales) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
           AS roll_mean_28,
       if(lag_7 IS NULL, NULL, stddev(net_sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
           AS roll_std_7
FROM merged
WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)
