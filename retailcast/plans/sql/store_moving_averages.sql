SELECT store_id, sale_date, net_sales, sales_ma_7, sales_ma_28 FROM store_series
