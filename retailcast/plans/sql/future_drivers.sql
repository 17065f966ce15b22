SELECT * EXCLUDE (store_id) FROM projected_drivers WHERE store_id IS NULL
