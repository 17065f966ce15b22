-- Views that the statements in this folder build on. DuckDB evaluates only those that are used.
-- NaN is removed through a list because DuckDB folds a plain test away when Parquet statistics,
-- which ignore NaN, seem to rule it out.
WITH RECURSIVE
reports AS (
    SELECT store_id, sale_date,
           [x FOR x IN [store_net_sales] IF NOT isnan(x)][1] AS store_net_sales, store_units,
           [x FOR x IN [COLUMNS('_pct$|_share$|_spend$|temp_c|rain_mm')] IF NOT isnan(x)][1],
           is_holiday, day_of_week, month_num
    FROM fact_store_daily
),
messages AS (
    SELECT message_id, received_at, store_id, sale_date,
           [x FOR x IN [store_net_sales] IF NOT isnan(x)][1] AS store_net_sales, store_units,
           [x FOR x IN [COLUMNS('_pct$|_share$|_spend$|temp_c|rain_mm')] IF NOT isnan(x)][1],
           is_holiday, day_of_week, month_num
    FROM store_daily_feed
),
latest_messages AS (
    SELECT * FROM messages
    WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, sale_date ORDER BY received_at DESC, message_id DESC) = 1
),

-- Every store's series, and under a null store_id the chain's.
days AS (
    SELECT store_id, sale_date,
           coalesce(sum(store_net_sales), 0) AS net_sales,
           coalesce(sum(store_units), 0)::BIGINT AS units,
           avg(COLUMNS('_pct$|_share$|_spend$|temp_c|rain_mm')),
           max(is_holiday) AS is_holiday, min(day_of_week) AS day_of_week,
           min(month_num) AS month_num
    FROM (SELECT * FROM reports WHERE store_id IS NOT NULL
          UNION ALL SELECT * REPLACE (NULL AS store_id) FROM reports)
    WHERE sale_date IS NOT NULL
    GROUP BY store_id, sale_date
),
series AS (
    SELECT *, row_number() OVER w AS row_no, count(*) OVER (PARTITION BY store_id) AS n,
           lag(net_sales, 1) OVER w AS lag_1, lag(net_sales, 7) OVER w AS lag_7,
           lag(net_sales, 14) OVER w AS lag_14, lag(net_sales, 28) OVER w AS lag_28,
           if(row_no > 7, avg(net_sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), NULL)
               AS roll_mean_7,
           if(row_no > 28, avg(net_sales) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), NULL)
               AS roll_mean_28,
           if(row_no > 7, stddev(net_sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), NULL)
               AS roll_std_7,
           if(row_no >= 7, avg(net_sales) OVER (w ROWS 6 PRECEDING), NULL) AS sales_ma_7,
           if(row_no >= 28, avg(net_sales) OVER (w ROWS 27 PRECEDING), NULL) AS sales_ma_28,
           if(n >= 14 AND row_no BETWEEN 4 AND n - 3,
              avg(net_sales) OVER (w ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING), NULL) AS trend
    FROM days
    WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)
),
chain_series AS (SELECT * EXCLUDE (store_id) FROM series WHERE store_id IS NULL),
store_series AS (SELECT * FROM series WHERE store_id IS NOT NULL),

features AS (
    SELECT store_id, sale_date, net_sales, COLUMNS('^lag_|^roll_'),
           COLUMNS('_pct$|_share$|_spend$|temp_c|rain_mm'), is_holiday, day_of_week, month_num
    FROM series
    WHERE row_no > 28
      AND COLUMNS('_pct$|_share$|_spend$|temp_c|rain_mm|is_holiday|day_of_week|month_num')
          IS NOT NULL
),
usable_store_days AS (
    SELECT *, row_number() OVER w AS row_no, count(*) OVER (PARTITION BY store_id) AS n,
           lag(net_sales, 7) OVER w AS baseline
    FROM features
    WHERE store_id IS NOT NULL
    WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)
),
fold_days AS (
    SELECT *, n - 30 * (7 - fold_no) AS n_train
    FROM (SELECT *, unnest(range(1, 7))::INT AS fold_no FROM usable_store_days)
    WHERE n_train >= 7 AND row_no <= n_train + 30
),
fold_errors AS (
    SELECT store_id, fold_no, 'Window_' || fold_no AS window_name,
           avg(abs(net_sales - baseline)) AS mae, sqrt(avg((net_sales - baseline) ** 2)) AS rmse,
           100 * avg(abs((net_sales - baseline) / (net_sales + 1e-9))) AS mape_pct
    FROM fold_days
    WHERE row_no > n_train
    GROUP BY store_id, fold_no
),

simple_errors AS (
    SELECT store_id, n, net_sales AS actual,
           unnest(['naive', 'seasonal_naive_7', 'rolling_mean_7']) AS model_name,
           net_sales - unnest([lag_1, lag_7, roll_mean_7]) AS miss
    FROM series
    WHERE row_no > greatest(n - 90, 7)
),
simple_leaderboard AS (
    SELECT store_id, model_name, count(*) AS n_scored, avg(abs(miss)) AS mae,
           sqrt(avg(miss ** 2)) AS rmse, 100 * avg(abs(miss / (actual + 1e-9))) AS mape_pct,
           row_number() OVER (PARTITION BY store_id ORDER BY round(mae, 6), model_name)::INT
               AS mae_rank
    FROM simple_errors
    GROUP BY store_id, model_name
),

weekly_patterns AS (
    SELECT store_id, row_no % 7 AS phase,
           avg(net_sales - trend) - avg(avg(net_sales - trend)) OVER (PARTITION BY store_id)
               AS seasonal
    FROM series
    GROUP BY store_id, phase
),
decomposed AS (
    SELECT s.store_id, sale_date, net_sales, trend, seasonal, net_sales - trend - seasonal AS resid
    FROM series s
    JOIN weekly_patterns p ON s.store_id IS NOT DISTINCT FROM p.store_id AND row_no % 7 = phase
),

deviations AS (
    SELECT store_id, n, row_no, net_sales - avg(net_sales) OVER w AS deviation
    FROM series
    WINDOW w AS (PARTITION BY store_id)
    QUALIFY max(net_sales) OVER w > min(net_sales) OVER w
),
correlations AS (
    SELECT a.store_id, a.n, lag_rows,
           sum(a.deviation * b.deviation) / first(sum(a.deviation * b.deviation)) OVER (
               PARTITION BY a.store_id ORDER BY lag_rows) AS acf
    FROM (SELECT *, unnest(range(61))::INT AS lag_rows FROM deviations) a
    JOIN deviations b
      ON a.store_id IS NOT DISTINCT FROM b.store_id AND b.row_no = a.row_no + lag_rows
    GROUP BY a.store_id, a.n, lag_rows
),
correlogram AS (
    SELECT store_id, lag_rows, acf,
           if(lag_rows = 0, 0, 1.959964 * sqrt((2 * sum(acf ** 2) OVER shorter - 1) / n)) AS band_95,
           lag_rows > 0 AND abs(acf) > band_95 AS is_significant
    FROM correlations
    WINDOW shorter AS (
        PARTITION BY store_id ORDER BY lag_rows ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
yule_walker AS (
    SELECT store_id, n, list(acf ORDER BY lag_rows)[2:] AS r, 0 AS k, []::DOUBLE[] AS phi
    FROM correlations
    GROUP BY store_id, n
    UNION ALL
    SELECT store_id, n, r, k + 1,
           list_append([phi[j] - newest * phi[k + 1 - j] FOR j IN range(1, k + 1)], newest)
    FROM (SELECT *,
                 (r[k + 1] - coalesce(list_sum([phi[j] * r[k + 1 - j] FOR j IN range(1, k + 1)]), 0))
                 / (1 - coalesce(list_sum([phi[j] * r[j] FOR j IN range(1, k + 1)]), 0)) AS newest
          FROM yule_walker
          WHERE k < 60 AND k + 1 < n // 2)
),
partial_correlogram AS (
    SELECT store_id, k AS lag_rows, if(k = 0, 1, phi[k]) AS pacf,
           if(k = 0, 0, 1.959964 / sqrt(n)) AS band_95,
           k > 0 AND abs(pacf) > band_95 AS is_significant
    FROM yule_walker
),

driver_steps AS (
    SELECT store_id, max(sale_date) AS last_date, driver, 0 AS step_no,
           list(level ORDER BY sale_date)[-7:] AS recent
    FROM features UNPIVOT (level FOR driver IN (
        avg_discount_pct, promo_sku_share, stockout_sku_share, marketing_spend, temp_c, rain_mm,
        humidity_pct))
    GROUP BY store_id, driver
    HAVING count(*) >= 7
    UNION ALL
    SELECT store_id, last_date, driver, step_no + 1, list_append(recent[2:], list_avg(recent))
    FROM driver_steps
    WHERE step_no < 30
),
projected_drivers AS (
    SELECT *, 0 AS is_holiday, (isodow(forecast_date) - 1)::INT AS day_of_week,
           month(forecast_date)::INT AS month_num
    FROM (SELECT store_id, step_no, last_date + step_no AS forecast_date, driver, recent[7] AS level
          FROM driver_steps WHERE step_no > 0)
    PIVOT (first(level) FOR driver IN (
        avg_discount_pct, promo_sku_share, stockout_sku_share, marketing_spend, temp_c, rain_mm,
        humidity_pct))
),

store_levels AS (
    SELECT store_id, count(store_net_sales) AS n_values, avg(store_net_sales) AS avg_store_sales,
           stddev(store_net_sales) AS std_store_sales,
           row_number() OVER (ORDER BY round(avg_store_sales, 6) DESC NULLS LAST, store_id)
               AS sales_rank
    FROM reports
    WHERE store_id IS NOT NULL
    GROUP BY store_id
),

issued_days AS (
    SELECT *, origin_date + days_ahead::INT AS sale_date
    FROM (SELECT * EXCLUDE (daily_sales), unnest(daily_sales) AS forecast,
                 generate_subscripts(daily_sales, 1) AS days_ahead
          FROM (SELECT * REPLACE (lower(trim(forecaster, ' ')) AS forecaster),
                       forecast_id = max(forecast_id) OVER (
                           PARTITION BY store_id, lower(trim(forecaster, ' ')), origin_date)
                           AS is_final
                FROM issued_forecasts))
    WHERE NOT isnan(forecast)
),

trade AS (
    SELECT * REPLACE ([x FOR x IN [net_sales] IF NOT isnan(x)][1] AS net_sales,
                      [x FOR x IN [discount_pct] IF NOT isnan(x)][1] AS discount_pct)
    FROM fact_store_product_daily
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL
),
pair_days AS (
    SELECT store_id, product_id, sale_date, coalesce(sum(units), 0)::BIGINT AS units,
           max(if(is_promo = 1, 1, 0)) AS is_promo, max(if(is_stockout = 1, 1, 0)) AS is_stockout
    FROM (SELECT store_id, product_id,
                 unnest(generate_series(min(sale_date), max(max(sale_date)) OVER (),
                                        INTERVAL 1 DAY))::DATE AS sale_date
          FROM trade GROUP BY store_id, product_id)
    LEFT JOIN trade USING (store_id, product_id, sale_date)
    GROUP BY store_id, product_id, sale_date
),
pair_series AS (
    SELECT *, row_number() OVER w AS row_no,
           lag(units, 1) OVER w::DOUBLE AS lag_1, lag(units, 7) OVER w::DOUBLE AS lag_7,
           lag(units, 14) OVER w::DOUBLE AS lag_14, lag(units, 28) OVER w::DOUBLE AS lag_28,
           avg(units) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_mean_7,
           avg(units) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_mean_28,
           stddev(units) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_std_7
    FROM pair_days
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY sale_date)
),

export_lines AS (
    SELECT [trim(regexp_replace(trim(field[2:], ' '), '^"(.*)"$', '\1'), ' ')
            FOR field IN regexp_extract_all(',' || line_text, ',( *"([^"]|"")*" *|[^,]*)')]
               AS fields,
           [if(regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(field AS DOUBLE)), try_cast(field AS DOUBLE), NULL)
            FOR field IN fields] AS doubles,
           [if(regexp_full_match(field, '[+-]?[0-9]+'), try_cast(field AS BIGINT), NULL)
            FOR field IN fields] AS integers,
           if(regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
              try_cast(fields[2] AS DATE), NULL) AS sale_date,
           CASE WHEN len(fields) <> 15 THEN 'bad_shape'
                WHEN integers[1] IS NULL OR sale_date IS NULL THEN 'bad_key'
                ELSE 'ok' END AS line_status
    FROM store_daily_csv
    WHERE line_text <> '' AND NOT starts_with(line_text, 'StoreID,')
)
