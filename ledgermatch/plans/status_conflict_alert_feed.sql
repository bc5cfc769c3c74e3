SELECT DISTINCT t.transaction_id, p.payment_id, t.user_id, t.amount, t.upi_app, t.bank, t.created_at, p.processed_at,
       'CRITICAL: Status Conflict' AS alert_level
FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id
WHERE t.status = 'SUCCESS' AND p.payment_status = 'FAILED'
