SELECT * EXCLUDE (store_id) FROM partial_correlogram WHERE store_id IS NULL
