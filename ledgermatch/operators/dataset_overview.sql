SELECT count(*)::BIGINT AS total_transactions, count(*) FILTER (WHERE status = 'SUCCESS')::BIGINT AS successful,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed, count(*) FILTER (WHERE status = 'PENDING')::BIGINT AS pending,
       CASE WHEN count(*) > 0 THEN ((2000 * count(*) FILTER (WHERE status = 'SUCCESS') + count(*)) // (2 * count(*))) / 10.0 END AS success_pct, CASE WHEN count(*) > 0 THEN ((2000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 10.0 END AS failed_pct, CASE WHEN count(*) > 0 THEN ((2000 * count(*) FILTER (WHERE status = 'PENDING') + count(*)) // (2 * count(*))) / 10.0 END AS pending_pct,
       sum(amount)::DECIMAL(22,2) AS total_volume_inr,
       sum(CASE WHEN status = 'FAILED' THEN amount END)::DECIMAL(22,2) AS failed_volume_inr,
       min(created_at) AS first_txn_at, max(created_at) AS last_txn_at,
       count(DISTINCT user_id)::BIGINT AS distinct_users, count(DISTINCT upi_app)::BIGINT AS distinct_apps,
       count(DISTINCT bank)::BIGINT AS distinct_banks
FROM txn_log
