SELECT category, count(*)::BIGINT AS total_txns, count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
       ((2000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 10.0 AS failure_rate_pct,
       sum(CASE WHEN status = 'SUCCESS' THEN amount END)::DECIMAL(22,2) AS successful_volume_inr
FROM txn_log GROUP BY category ORDER BY failure_rate_pct DESC
