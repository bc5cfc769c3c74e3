SELECT transaction_id, user_id, sender_upi, receiver_upi, amount, currency, upper(trim(status)) AS status,
       upi_app, bank, category, created_at, device_type, city
FROM txn_log
WHERE transaction_id IS NOT NULL AND amount > 0 AND status IN ('SUCCESS', 'FAILED', 'PENDING')
