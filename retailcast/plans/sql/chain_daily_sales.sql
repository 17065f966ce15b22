SELECT sale_date, net_sales FROM chain_series
