WITH blocks AS (
    SELECT store_id, avg(net_sales) AS level, max(net_sales) - min(net_sales) AS swing
    FROM store_series
    GROUP BY store_id, (row_no - 1) // 7
    HAVING count(*) = 7
),
related AS (
    SELECT store_id, regr_slope(swing, level) AS swing_slope, corr(swing, level) AS swing_corr
    FROM blocks
    GROUP BY store_id
    HAVING count(*) >= 3 AND stddev(level) > 1e-9 AND stddev(swing) > 1e-9
)
SELECT store_id, count(level) AS n_blocks, avg(level) AS mean_level, avg(swing) AS mean_swing,
       swing_slope, swing_corr
FROM (SELECT DISTINCT store_id FROM store_series)
LEFT JOIN blocks USING (store_id)
LEFT JOIN related USING (store_id)
GROUP BY ALL
