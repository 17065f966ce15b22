SELECT store_id, sale_date, net_sales, resid, resid / stddev(resid) OVER w AS z_score,
       sale_date IN (SELECT holiday_date FROM holiday_calendar) AS on_holiday
FROM decomposed
WHERE store_id IS NOT NULL
WINDOW w AS (PARTITION BY store_id)
QUALIFY stddev(resid) OVER w >= 1e-6 AND abs(z_score) > 3
