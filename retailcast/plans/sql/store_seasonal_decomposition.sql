SELECT * FROM decomposed WHERE store_id IS NOT NULL
