WITH p AS (SELECT *, TRUE AS matched FROM settlements WHERE transaction_id IS NOT NULL),
j AS (SELECT t.*, p.payment_id, p.processed_amount, p.payment_status, p.processed_at, p.matched
      FROM txn_log t LEFT JOIN p ON t.transaction_id = p.transaction_id),
l AS (SELECT *, (amount - coalesce(processed_amount, 0))::DECIMAL(13,2) AS variance,
  CASE WHEN matched IS NULL AND status = 'SUCCESS' THEN 'Missing Payment'
       WHEN amount <> processed_amount THEN 'Amount Mismatch'
       WHEN status = 'FAILED' THEN 'Failed Transaction'
       WHEN status = 'PENDING' AND payment_status IS NULL THEN 'Pending — No Payment Record'
       WHEN status = 'SUCCESS' AND payment_status = 'FAILED' THEN 'Status Conflict — Txn Success / Payment Failed'
       ELSE 'Valid' END AS full_label
  FROM j),
s AS (SELECT *, CASE full_label WHEN 'Pending — No Payment Record' THEN 'Pending — No Record'
       WHEN 'Status Conflict — Txn Success / Payment Failed' THEN 'Status Conflict' ELSE full_label END AS short_label
  FROM l)
SELECT transaction_id, user_id, amount AS txn_amount, processed_amount, variance, status AS txn_status,
       payment_status, upi_app, bank, city, created_at, processed_at, full_label AS reconciliation_status
FROM s
ORDER BY reconciliation_status, created_at
