SELECT * EXCLUDE (store_id) FROM decomposed WHERE store_id IS NULL
