SELECT store_id, sale_date, row_no, net_sales, if(row_no > n - 90, 'test', 'train') AS split_name
FROM store_series
