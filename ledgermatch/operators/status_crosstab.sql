WITH p AS (SELECT *, TRUE AS matched FROM settlements WHERE transaction_id IS NOT NULL)
SELECT t.status AS txn_status, p.payment_status, coalesce(p.matched, FALSE) AS matched, count(*)::BIGINT AS record_count,
       sum(t.amount)::DECIMAL(22,2) AS total_amount_inr
FROM txn_log t LEFT JOIN p ON t.transaction_id = p.transaction_id
GROUP BY ALL
