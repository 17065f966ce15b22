SELECT line_status, integers[1] AS store_id, sale_date, doubles[3] AS store_net_sales,
       integers[4] AS store_units, doubles[5] AS avg_discount_pct, doubles[6] AS promo_sku_share,
       doubles[7] AS stockout_sku_share, doubles[8] AS marketing_spend, doubles[9] AS temp_c,
       doubles[10] AS rain_mm, doubles[11] AS humidity_pct,
       try_cast(integers[12] AS INT) AS is_holiday, try_cast(integers[13] AS INT) AS day_of_week,
       try_cast(integers[14] AS INT) AS month_num
FROM export_lines
WHERE line_status = 'ok'
UNION ALL BY NAME
SELECT line_status FROM export_lines WHERE line_status <> 'ok'
