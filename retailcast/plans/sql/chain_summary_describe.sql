SELECT measure_name, count(x) AS n_values, avg(x) AS mean_value, stddev(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (VALUES ('net_sales'), ('units'), ('avg_discount_pct')) AS measures(measure_name)
LEFT JOIN (UNPIVOT chain_series ON net_sales, units, avg_discount_pct INTO NAME measure_name VALUE x)
    USING (measure_name)
GROUP BY measure_name
