WITH m AS (SELECT t.*, p.payment_id, p.processed_amount, p.payment_status, p.processed_at,
                  epoch_us(p.processed_at) - epoch_us(t.created_at) AS us
           FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id)
SELECT transaction_id, payment_id, created_at, processed_at,
       CASE WHEN processed_at IS NULL THEN NULL ELSE (-us) / 1000000.0 END AS seconds_early,
       CASE WHEN processed_at IS NULL THEN 'No Settlement Time' ELSE 'Settled Before Initiation' END AS anomaly
FROM m
WHERE processed_at IS NULL OR (created_at IS NOT NULL AND processed_at < created_at)
