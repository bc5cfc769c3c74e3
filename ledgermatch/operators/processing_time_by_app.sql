WITH m AS (SELECT t.*, p.payment_id, p.processed_amount, p.payment_status, p.processed_at,
                  epoch_us(p.processed_at) - epoch_us(t.created_at) AS us
           FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id)
SELECT upi_app, CASE WHEN count(us) > 0 THEN (sign(sum(us)) * ((2 * abs(sum(us)::HUGEINT) + count(us) * 10000) // (2 * count(us) * 10000))) / 100.0 END AS avg_processing_sec, count(*)::BIGINT AS payment_count
FROM m GROUP BY upi_app ORDER BY avg_processing_sec DESC
