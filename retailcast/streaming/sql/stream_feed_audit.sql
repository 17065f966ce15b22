SELECT received_at::DATE AS received_date, count(*) AS n_deliveries,
       count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (store_id IS NULL OR sale_date IS NULL) AS n_null_key,
       count(DISTINCT message_id) FILTER (store_net_sales IS NULL) AS n_missing_sales,
       count(DISTINCT message_id) FILTER (received_at::DATE - sale_date > 1) AS n_late,
       max(received_at::DATE - sale_date)::INT AS max_delay_days
FROM messages
GROUP BY received_date
