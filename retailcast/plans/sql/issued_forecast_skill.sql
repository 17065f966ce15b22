SELECT forecaster, horizon_week, count(*) AS n_scored,
       avg(abs(actual.net_sales - forecast)) AS forecast_mae,
       avg(abs(actual.net_sales - earlier.net_sales)) AS baseline_mae,
       forecast_mae / nullif(baseline_mae, 0) AS mae_ratio
FROM (SELECT *, ceil(days_ahead / 7)::INT AS horizon_week FROM issued_days WHERE is_final) issued
JOIN days actual USING (store_id, sale_date)
JOIN days earlier
  ON earlier.store_id = issued.store_id AND earlier.sale_date = issued.sale_date - 7 * horizon_week
GROUP BY forecaster, horizon_week
