WITH ratios AS (
    SELECT *, row_no % 7 AS phase, if(net_sales > 0 AND trend > 0, net_sales / trend, NULL) AS ratio
    FROM store_series
),
indexes AS (
    SELECT store_id, phase,
           if(count(avg(ratio)) OVER w = 7, avg(ratio) / avg(avg(ratio)) OVER w, NULL)
               AS seasonal_index
    FROM ratios
    GROUP BY store_id, phase
    WINDOW w AS (PARTITION BY store_id)
)
SELECT store_id, sale_date, net_sales, trend, seasonal_index, ratio / seasonal_index AS resid_index
FROM ratios JOIN indexes USING (store_id, phase)
