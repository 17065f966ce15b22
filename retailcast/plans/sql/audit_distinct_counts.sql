SELECT count(DISTINCT sale_date) AS distinct_dates, count(DISTINCT store_id) AS distinct_stores
FROM reports
