SELECT store_id, fold_no, n_train, min(sale_date) AS train_start,
       max(sale_date) FILTER (row_no <= n_train) AS train_end,
       min(sale_date) FILTER (row_no > n_train) AS test_start, max(sale_date) AS test_end
FROM fold_days
GROUP BY store_id, fold_no, n_train
