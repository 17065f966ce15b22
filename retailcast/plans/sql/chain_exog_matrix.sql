SELECT sale_date, net_sales, coalesce(COLUMNS('_pct$|_share$|_spend$|temp_c|rain_mm'), 0),
       coalesce(is_holiday, 0)::DOUBLE AS is_holiday,
       if(day_of_week = 1, 1e0, 0) AS dow_1, if(day_of_week = 2, 1e0, 0) AS dow_2,
       if(day_of_week = 3, 1e0, 0) AS dow_3, if(day_of_week = 4, 1e0, 0) AS dow_4,
       if(day_of_week = 5, 1e0, 0) AS dow_5, if(day_of_week = 6, 1e0, 0) AS dow_6
FROM chain_series
