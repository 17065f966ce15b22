SELECT * FROM correlogram WHERE store_id IS NOT NULL
