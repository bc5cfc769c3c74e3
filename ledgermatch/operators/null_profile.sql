SELECT count(*) FILTER (WHERE transaction_id IS NULL)::BIGINT AS null_transaction_id,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_user_id,
       count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_amount,
       count(*) FILTER (WHERE status IS NULL)::BIGINT AS null_status,
       count(*) FILTER (WHERE created_at IS NULL)::BIGINT AS null_created_at
FROM txn_log
