SELECT count(*)::BIGINT AS total_raw_records FROM txn_log
