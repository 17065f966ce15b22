SELECT (SELECT count(*) FROM reports) AS row_count, count(*)::INT AS column_count,
       string_agg(column_name, ',') AS column_names
FROM (DESCRIBE fact_store_daily)
