SELECT store_id, product_id, sale_date, units, COLUMNS('^lag_|^roll_'), is_promo, is_stockout,
       (isodow(sale_date) - 1)::INT AS day_of_week, month(sale_date)::INT AS month_num
FROM pair_series
WHERE row_no > 28
