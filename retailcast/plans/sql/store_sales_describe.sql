SELECT store_id, count(x) AS n_values, avg(x) AS mean_value, stddev(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT store_id, store_net_sales AS x FROM reports WHERE store_id IS NOT NULL)
GROUP BY store_id
