SELECT city, count(*)::BIGINT AS total, count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 100.0 END AS failure_rate_pct,
       sum(amount)::DECIMAL(22,2) AS total_volume_inr
FROM txn_log GROUP BY city ORDER BY failure_rate_pct DESC
