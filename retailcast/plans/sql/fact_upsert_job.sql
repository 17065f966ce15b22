SELECT *, 'kept' AS row_action FROM reports ANTI JOIN latest_messages USING (store_id, sale_date)
UNION ALL
SELECT * EXCLUDE (message_id, received_at), 'replaced'
FROM latest_messages SEMI JOIN reports USING (store_id, sale_date)
UNION ALL
SELECT * EXCLUDE (message_id, received_at), 'inserted'
FROM latest_messages ANTI JOIN reports USING (store_id, sale_date)
