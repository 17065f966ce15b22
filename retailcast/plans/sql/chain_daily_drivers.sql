SELECT sale_date, net_sales, COLUMNS('_pct$|_share$|_spend$|temp_c|rain_mm'),
       is_holiday, day_of_week, month_num
FROM chain_series
