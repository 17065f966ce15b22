WITH measures AS (
    SELECT unnest(range(3, 15)) AS field_no,
           unnest(['store_net_sales', 'store_units', 'avg_discount_pct', 'promo_sku_share',
                   'stockout_sku_share', 'marketing_spend', 'temp_c', 'rain_mm', 'humidity_pct',
                   'is_holiday', 'day_of_week', 'month_num']) AS column_name
),
cells AS (
    SELECT unnest(range(1, 16)) AS field_no, unnest(fields) AS field, unnest(doubles) AS parsed
    FROM export_lines
    WHERE line_status <> 'bad_shape'
)
SELECT column_name, count(*) FILTER (field = '') AS n_empty, count(parsed) AS n_parsed,
       count(*) FILTER (field <> '' AND parsed IS NULL) AS n_failed, avg(parsed) AS mean_parsed,
       avg(coalesce(parsed, 0)) FILTER (field IS NOT NULL) AS mean_filled
FROM measures LEFT JOIN cells USING (field_no)
GROUP BY column_name
