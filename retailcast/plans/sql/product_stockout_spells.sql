WITH marked AS (
    SELECT *, count(*) FILTER (is_stockout = 0) OVER w AS run,
           avg(units) FILTER (is_stockout = 0) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
               AS usual
    FROM pair_days
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date)
)
SELECT store_id, product_id, min(sale_date) AS start_date, max(sale_date) AS end_date,
       count(*) AS n_days, sum(units)::BIGINT AS units_sold,
       first(usual ORDER BY sale_date) AS usual_units,
       if(usual_units IS NULL, NULL, greatest(usual_units * n_days - units_sold, 0)) AS lost_units
FROM marked
WHERE is_stockout = 1
GROUP BY store_id, product_id, run
