SELECT * FROM simple_leaderboard WHERE store_id IS NOT NULL
