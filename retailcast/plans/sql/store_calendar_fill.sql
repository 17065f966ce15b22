WITH added AS (
    SELECT store_id,
           unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM store_series
    GROUP BY store_id
    EXCEPT SELECT store_id, sale_date FROM store_series
)
SELECT store_id, sale_date, is_added, if(is_added, 0, net_sales) AS net_sales,
       COLUMNS('_pct$|_share$|_spend$|temp_c|rain_mm'), is_holiday,
       (isodow(sale_date) - 1)::INT AS day_of_week, month(sale_date)::INT AS month_num
FROM (SELECT *, false AS is_added FROM store_series
      UNION ALL BY NAME
      SELECT *, true AS is_added FROM added LEFT JOIN chain_series USING (sale_date))
