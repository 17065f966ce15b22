SELECT * FROM features WHERE store_id IS NOT NULL
