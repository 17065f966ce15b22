SELECT sale_date, count(*) AS n_stores, coalesce(sum(store_net_sales), 0) AS net_sales,
       coalesce(sum(store_units), 0)::BIGINT AS units,
       avg(COLUMNS('_pct$|_share$|_spend$|temp_c|rain_mm')), max(is_holiday) AS is_holiday
FROM latest_messages
GROUP BY sale_date
