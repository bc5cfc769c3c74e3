SELECT count(*)::BIGINT AS missing_payment_count FROM txn_log t
WHERE t.status = 'SUCCESS'
  AND NOT EXISTS (SELECT 1 FROM settlements p WHERE p.transaction_id = t.transaction_id)
