WITH ahead AS (
    SELECT store_id, unnest(range(1, 31))::INT AS step_no, max(sale_date) AS last_date,
           list_avg(list(avg_discount_pct ORDER BY avg_discount_pct IS NULL, sale_date DESC)[:7])
               AS usual_discount,
           list_avg(list(promo_sku_share ORDER BY promo_sku_share IS NULL, sale_date DESC)[:7])
               AS usual_promo,
           list_avg(list(marketing_spend ORDER BY marketing_spend IS NULL, sale_date DESC)[:7])
               AS usual_marketing
    FROM store_series
    GROUP BY store_id
),
plans AS (
    SELECT * FROM driver_plan
    QUALIFY row_number() OVER (
        PARTITION BY store_id, plan_date ORDER BY issued_at DESC, plan_id DESC) = 1
)
SELECT a.store_id, step_no, last_date + step_no AS forecast_date, plan_id,
       coalesce([x FOR x IN [avg_discount_pct] IF NOT isnan(x)][1], usual_discount) AS avg_discount_pct,
       coalesce([x FOR x IN [promo_sku_share] IF NOT isnan(x)][1], usual_promo) AS promo_sku_share,
       coalesce([x FOR x IN [marketing_spend] IF NOT isnan(x)][1], usual_marketing) AS marketing_spend,
       (last_date + step_no IN (SELECT holiday_date FROM holiday_calendar))::INT AS is_holiday,
       (isodow(forecast_date) - 1)::INT AS day_of_week, month(forecast_date)::INT AS month_num
FROM ahead a LEFT JOIN plans p ON p.store_id = a.store_id AND plan_date = last_date + step_no
