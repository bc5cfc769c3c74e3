SELECT date_trunc('hour', created_at) AS window_start, upi_app, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
       ((20000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 100.0 AS failure_rate_pct
FROM txn_log WHERE created_at IS NOT NULL GROUP BY 1, 2
