SELECT p.processed_at::DATE AS processed_date, count(*)::BIGINT AS orphan_count,
       sum(p.processed_amount)::DECIMAL(22,2) AS orphan_amount_inr
FROM settlements p
WHERE p.transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM txn_log t WHERE t.transaction_id = p.transaction_id)
GROUP BY 1
