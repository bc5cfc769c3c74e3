SELECT 'transactions' AS tbl, count(*)::BIGINT AS row_count FROM txn_log
UNION ALL
SELECT 'payments' AS tbl, count(*)::BIGINT AS row_count FROM settlements
