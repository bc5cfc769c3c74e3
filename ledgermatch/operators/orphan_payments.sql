SELECT p.payment_id, p.transaction_id, p.processed_amount, p.payment_status, p.processed_at
FROM settlements p
WHERE p.transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM txn_log t WHERE t.transaction_id = p.transaction_id)
