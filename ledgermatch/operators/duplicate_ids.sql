SELECT transaction_id, count(*)::BIGINT AS dup_count FROM txn_log GROUP BY transaction_id
HAVING count(*) > 1 ORDER BY dup_count DESC
