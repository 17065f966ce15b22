SELECT sale_date, net_sales, units, avg_discount_pct, promo_sku_share, stockout_sku_share,
       marketing_spend, temp_c, is_holiday
FROM chain_series
