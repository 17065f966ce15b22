SELECT store_id,
       (SELECT count(DISTINCT sale_date) FROM reports) - count(DISTINCT sale_date) AS n_missing
FROM reports
WHERE store_id IS NOT NULL
GROUP BY store_id
HAVING n_missing > 0
