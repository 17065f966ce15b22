WITH runs AS (
    SELECT *, count(*) FILTER (units <= 0) OVER (PARTITION BY store_id, product_id, run) AS idle_days
    FROM (SELECT *, count(*) FILTER (units > 0) OVER (
                        PARTITION BY store_id, product_id ORDER BY sale_date) AS run
          FROM pair_days)
)
SELECT store_id, product_id, min(sale_date) AS first_date, count(*) AS n_days,
       count(*) FILTER (units > 0) AS n_demand_days, avg((units <= 0)::INT) AS idle_share,
       avg(units) FILTER (units > 0) AS mean_demand, stddev(units) FILTER (units > 0) AS std_demand,
       max(idle_days) AS longest_idle_run
FROM runs
GROUP BY store_id, product_id
