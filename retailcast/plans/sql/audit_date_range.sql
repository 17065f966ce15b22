SELECT min(sale_date) AS first_date, max(sale_date) AS last_date FROM reports
