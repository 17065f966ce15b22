SELECT store_id, sale_date, * EXCLUDE (store_id, sale_date, received_at) FROM latest_messages
