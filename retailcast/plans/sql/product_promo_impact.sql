SELECT product_id, category,
       count(*) FILTER (is_stockout = 0 AND is_promo = 1) AS promo_days,
       count(*) FILTER (is_stockout = 0 AND is_promo = 0) AS regular_days,
       avg(units) FILTER (is_stockout = 0 AND is_promo = 1) AS avg_promo_units,
       avg(units) FILTER (is_stockout = 0 AND is_promo = 0) AS avg_regular_units,
       if(avg_regular_units > 0, avg_promo_units / avg_regular_units, NULL) AS promo_lift
FROM pair_days LEFT JOIN dim_product USING (product_id)
GROUP BY product_id, category
