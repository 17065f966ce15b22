SELECT store_id, count(*)::INT AS n_folds, avg(mae) AS avg_mae, avg(rmse) AS avg_rmse,
       avg(mape_pct) AS avg_mape_pct
FROM fold_errors
GROUP BY store_id
