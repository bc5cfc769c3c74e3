SELECT count(*)::BIGINT AS mismatch_count, sum(abs(t.amount - p.processed_amount))::DECIMAL(23,2) AS total_variance_inr
FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id
WHERE t.amount <> p.processed_amount
