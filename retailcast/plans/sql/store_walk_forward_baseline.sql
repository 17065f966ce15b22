SELECT * FROM fold_errors
