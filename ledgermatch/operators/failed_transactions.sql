SELECT transaction_id, user_id, amount, upi_app, bank, city, created_at, hour(created_at)::INTEGER AS failure_hour
FROM txn_log WHERE status = 'FAILED' ORDER BY created_at
