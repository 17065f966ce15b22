SELECT * FROM store_levels
