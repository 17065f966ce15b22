SELECT count(*) - count(DISTINCT (store_id, sale_date)) AS duplicate_keys FROM reports
