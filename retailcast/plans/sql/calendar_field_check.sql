WITH calendar AS (
    SELECT sale_date, dayname(sale_date) AS day_name, (isodow(sale_date) - 1)::INT AS day_of_week,
           month(sale_date)::INT AS month_num,
           (sale_date IN (SELECT holiday_date FROM holiday_calendar))::INT AS is_holiday
    FROM chain_series
)
SELECT c.*, count(*) AS n_rows,
       count(*) FILTER (r.day_of_week IS DISTINCT FROM c.day_of_week) AS n_wrong_weekday,
       count(*) FILTER (r.month_num IS DISTINCT FROM c.month_num) AS n_wrong_month,
       count(*) FILTER (r.is_holiday IS DISTINCT FROM c.is_holiday) AS n_wrong_holiday
FROM calendar c JOIN reports r USING (sale_date)
GROUP BY ALL
