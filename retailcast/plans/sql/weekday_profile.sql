SELECT dayname(sale_date) AS day_name, (isodow(sale_date) - 1)::INT AS weekday_num,
       count(store_net_sales) AS n_values, avg(store_net_sales) AS avg_store_sales
FROM reports
WHERE sale_date IS NOT NULL
GROUP BY ALL
