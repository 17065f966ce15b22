SELECT store_id, sale_date, count(*) AS n_rows, count(*) - 1 AS n_surplus,
       count(DISTINCT reports) AS n_versions, min(store_net_sales) AS min_sales,
       max(store_net_sales) AS max_sales
FROM reports
GROUP BY store_id, sale_date
HAVING count(*) > 1
