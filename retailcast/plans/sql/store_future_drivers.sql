SELECT * FROM projected_drivers WHERE store_id IS NOT NULL
