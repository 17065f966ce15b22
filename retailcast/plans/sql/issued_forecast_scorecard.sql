SELECT store_id, forecaster, count(*) AS n_scored, avg(abs(net_sales - forecast)) AS mae,
       sqrt(avg((net_sales - forecast) ** 2)) AS rmse,
       100 * avg(abs((net_sales - forecast) / (net_sales + 1e-9))) AS mape_pct,
       row_number() OVER (PARTITION BY store_id ORDER BY round(mae, 6), forecaster)::INT AS mae_rank
FROM issued_days JOIN days USING (store_id, sale_date)
WHERE is_final
GROUP BY store_id, forecaster
