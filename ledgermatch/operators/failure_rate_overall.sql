SELECT count(*)::BIGINT AS total_transactions, count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed_count,
       count(*) FILTER (WHERE status = 'SUCCESS')::BIGINT AS success_count, count(*) FILTER (WHERE status = 'PENDING')::BIGINT AS pending_count,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 100.0 END AS failure_rate_pct
FROM txn_log
