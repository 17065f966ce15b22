SELECT store_id, sale_date, count(DISTINCT product_id) AS n_products,
       coalesce(sum(net_sales), 0) AS net_sales, coalesce(sum(units), 0)::BIGINT AS units,
       avg(discount_pct) AS avg_discount_pct,
       count(DISTINCT product_id) FILTER (is_promo = 1) / n_products AS promo_sku_share,
       count(DISTINCT product_id) FILTER (is_stockout = 1) / n_products AS stockout_sku_share
FROM trade
GROUP BY store_id, sale_date
