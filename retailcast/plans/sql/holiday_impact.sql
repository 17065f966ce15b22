SELECT is_holiday, count(*) AS n_rows, avg(store_net_sales) AS avg_store_sales,
       avg(store_units) AS avg_store_units
FROM reports
WHERE is_holiday IS NOT NULL
GROUP BY is_holiday
