WITH standing AS (
    SELECT * FROM issued_days
    QUALIFY row_number() OVER (
        PARTITION BY store_id, forecaster, sale_date ORDER BY origin_date DESC, forecast_id DESC) = 1
)
SELECT forecaster, sale_date, count(*) AS n_stores, avg(abs(forecast - store_net_sales)) AS mae,
       sqrt(avg((forecast - store_net_sales) ** 2)) AS rmse, avg(forecast - store_net_sales) AS bias
FROM standing JOIN latest_messages USING (store_id, sale_date)
WHERE store_net_sales IS NOT NULL
GROUP BY forecaster, sale_date
