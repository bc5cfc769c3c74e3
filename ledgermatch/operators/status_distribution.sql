SELECT status, count(*)::BIGINT AS count FROM txn_log GROUP BY status ORDER BY count DESC
