WITH m AS (SELECT t.transaction_id, p.payment_id, t.user_id, t.upi_app, t.bank, t.created_at, p.processed_at,
                  epoch_us(p.processed_at) - epoch_us(t.created_at) AS us
           FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id)
SELECT transaction_id, payment_id, user_id, upi_app, bank, created_at, processed_at,
       ((sign(us) * ((abs(us) + 5000) // 10000))::DECIMAL(20,0) / 100)::DECIMAL(20,2) AS processing_seconds
FROM m WHERE us > 60000000
