SELECT * EXCLUDE (store_id) FROM correlogram WHERE store_id IS NULL
