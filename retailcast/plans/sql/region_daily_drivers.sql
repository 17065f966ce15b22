SELECT coalesce(region_name, 'unknown') AS region_name, sale_date,
       count(DISTINCT store_id) AS n_stores, coalesce(sum(store_net_sales), 0) AS net_sales,
       coalesce(sum(store_units), 0)::BIGINT AS units,
       avg(COLUMNS('_pct$|_share$|_spend$|temp_c|rain_mm')),
       max(is_holiday) AS is_holiday, min(day_of_week) AS day_of_week, min(month_num) AS month_num
FROM reports LEFT JOIN dim_store USING (store_id)
WHERE sale_date IS NOT NULL
GROUP BY 1, 2
