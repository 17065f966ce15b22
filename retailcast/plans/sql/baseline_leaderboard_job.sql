SELECT * EXCLUDE (store_id) FROM simple_leaderboard WHERE store_id IS NULL
