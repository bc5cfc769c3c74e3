SELECT t.transaction_id, t.user_id, t.amount, t.status AS txn_status, t.upi_app, t.bank, t.created_at,
       'Missing Payment' AS issue_type
FROM txn_log t
WHERE t.status = 'SUCCESS'
  AND NOT EXISTS (SELECT 1 FROM settlements p WHERE p.transaction_id = t.transaction_id)
ORDER BY t.amount DESC
