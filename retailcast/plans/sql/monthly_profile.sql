SELECT month_num, count(store_net_sales) AS n_values, avg(store_net_sales) AS avg_store_sales
FROM reports
WHERE month_num IS NOT NULL
GROUP BY month_num
