SELECT status, count(*)::BIGINT AS count FROM txn_log
WHERE transaction_id IS NOT NULL AND amount > 0 AND status IN ('SUCCESS', 'FAILED', 'PENDING')
GROUP BY status
