WITH base AS (SELECT date_trunc('month', created_at)::DATE AS txn_month, count(*) AS transactions,
                     count(*) FILTER (WHERE status = 'FAILED') AS failed, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 100.0 END AS failure_rate_pct,
                     sum(CASE WHEN status = 'SUCCESS' THEN amount END) AS vol, count(DISTINCT user_id) AS users
              FROM txn_log GROUP BY 1),
miss AS (SELECT date_trunc('month', t.created_at)::DATE AS txn_month, count(*) AS n FROM txn_log t
         WHERE t.status = 'SUCCESS' AND NOT EXISTS (SELECT 1 FROM settlements p WHERE p.transaction_id = t.transaction_id)
         GROUP BY 1),
mism AS (SELECT date_trunc('month', t.created_at)::DATE AS txn_month, count(*) AS n
         FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id
         WHERE t.amount <> p.processed_amount GROUP BY 1),
conf AS (SELECT date_trunc('month', t.created_at)::DATE AS txn_month, count(*) AS n
         FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id
         WHERE t.status = 'SUCCESS' AND p.payment_status = 'FAILED' GROUP BY 1)
SELECT b.txn_month, b.transactions::BIGINT AS transactions, b.failed::BIGINT AS failed, b.failure_rate_pct,
       b.vol::DECIMAL(22,2) AS successful_volume_inr, b.users::BIGINT AS distinct_users,
       coalesce(miss.n, 0)::BIGINT AS missing_payments, coalesce(mism.n, 0)::BIGINT AS amount_mismatches,
       coalesce(conf.n, 0)::BIGINT AS status_conflicts
FROM base b
LEFT JOIN miss ON b.txn_month IS NOT DISTINCT FROM miss.txn_month
LEFT JOIN mism ON b.txn_month IS NOT DISTINCT FROM mism.txn_month
LEFT JOIN conf ON b.txn_month IS NOT DISTINCT FROM conf.txn_month
