SELECT CASE WHEN amount < 1000 THEN '< ₹1,000' WHEN amount < 5000 THEN '₹1,000 – ₹5,000'
            WHEN amount < 10000 THEN '₹5,000 – ₹10,000' WHEN amount < 50000 THEN '₹10,000 – ₹50,000'
            ELSE '> ₹50,000' END AS amount_bucket, count(*)::BIGINT AS total_txns, count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 100.0 END AS failure_rate_pct, sum(CASE WHEN status = 'FAILED' THEN amount END)::DECIMAL(22,2) AS failed_volume_inr
FROM txn_log GROUP BY 1 ORDER BY min(coalesce(amount, 1e15))
