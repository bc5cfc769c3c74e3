SELECT upi_app, count(*)::BIGINT AS total, count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 100.0 END AS failure_rate_pct
FROM txn_log GROUP BY upi_app ORDER BY failure_rate_pct DESC
