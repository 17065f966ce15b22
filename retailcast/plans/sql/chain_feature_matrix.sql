SELECT * EXCLUDE (store_id) FROM features WHERE store_id IS NULL
