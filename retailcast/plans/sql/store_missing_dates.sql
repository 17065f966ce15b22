WITH absent AS (
    SELECT store_id, sale_date,
           row_no - row_number() OVER (PARTITION BY store_id ORDER BY sale_date) AS run
    FROM (SELECT DISTINCT store_id FROM reports WHERE store_id IS NOT NULL) stores,
         LATERAL (SELECT sale_date, row_no FROM chain_series
                  WHERE sale_date NOT IN (
                      SELECT sale_date FROM days WHERE days.store_id = stores.store_id))
)
SELECT store_id, min(sale_date) AS gap_start, max(sale_date) AS gap_end, count(*) AS n_missing,
       sum(count(*)) OVER (PARTITION BY store_id)::BIGINT AS store_total_missing
FROM absent
GROUP BY store_id, run
