WITH bands AS (
    SELECT store_id,
           (4 * (row_number() OVER (ORDER BY round(avg(net_sales), 6), store_id) - 1)
            // count(*) OVER () + 1)::INT AS size_band
    FROM store_series
    WHERE n >= 97 AND row_no <= n - 90
    GROUP BY store_id
)
SELECT size_band, model_name, count(DISTINCT store_id) AS n_stores, avg(abs(miss)) AS mae,
       avg(actual) AS mean_actual, if(mean_actual > 0, 100 * mae / mean_actual, NULL) AS mae_pct
FROM simple_errors JOIN bands USING (store_id)
GROUP BY size_band, model_name
