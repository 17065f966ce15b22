SELECT store_id, product_id, model_name, count(*) AS n_scored, avg(abs(miss)) AS mae,
       sqrt(avg(miss ** 2)) AS rmse,
       row_number() OVER (PARTITION BY store_id, product_id ORDER BY round(mae, 6), model_name)::INT
           AS mae_rank
FROM (SELECT store_id, product_id,
             unnest(['naive', 'seasonal_naive_7', 'rolling_mean_7']) AS model_name,
             units - unnest([lag_1, lag_7, roll_mean_7]) AS miss
      FROM pair_series
      WHERE row_no > 7 AND sale_date > (SELECT max(sale_date) FROM trade) - 90)
GROUP BY store_id, product_id, model_name
