SELECT * FROM partial_correlogram WHERE store_id IS NOT NULL
