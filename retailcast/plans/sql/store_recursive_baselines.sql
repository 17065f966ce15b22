WITH RECURSIVE steps AS (
    SELECT store_id, 0 AS step_no, max(sale_date) AS last_date,
           list(net_sales ORDER BY sale_date)[-7:] AS last_week, last_week AS smoothed
    FROM store_series
    WHERE n >= 7
    GROUP BY store_id
    UNION ALL
    SELECT store_id, step_no + 1, last_date, last_week, list_append(smoothed[2:], list_avg(smoothed))
    FROM steps
    WHERE step_no < 30
)
SELECT store_id, step_no, last_date + step_no AS forecast_date, last_week[7] AS naive,
       last_week[(step_no - 1) % 7 + 1] AS seasonal_naive_7, smoothed[7] AS rolling_mean_7
FROM steps
WHERE step_no > 0
