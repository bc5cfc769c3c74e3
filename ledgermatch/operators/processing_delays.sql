WITH m AS (SELECT t.*, p.payment_id, p.processed_amount, p.payment_status, p.processed_at,
                  epoch_us(p.processed_at) - epoch_us(t.created_at) AS us
           FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id)
SELECT transaction_id, user_id, amount, created_at, processed_at,
       ((sign(us) * ((abs(us) + 5000) // 10000))::DECIMAL(20,0) / 100)::DECIMAL(20,2) AS processing_seconds,
       CASE WHEN us > 60000000 THEN 'High Delay' WHEN us > 30000000 THEN 'Moderate Delay' ELSE 'Normal' END
         AS delay_category,
       upi_app, bank
FROM m ORDER BY processing_seconds DESC
