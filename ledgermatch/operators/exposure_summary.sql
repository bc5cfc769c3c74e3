WITH o AS (
  SELECT *, lag(created_at) OVER w AS prev_time, lag(transaction_id) OVER w AS prev_id,
         lag(status) OVER w AS prev_status
  FROM txn_log
  WINDOW w AS (PARTITION BY user_id, amount ORDER BY created_at NULLS LAST, transaction_id NULLS LAST,
               status NULLS LAST, sender_upi NULLS LAST, receiver_upi NULLS LAST, currency NULLS LAST,
               upi_app NULLS LAST, bank NULLS LAST, category NULLS LAST, device_type NULLS LAST, city NULLS LAST)),
f AS (SELECT *, epoch_us(created_at) - epoch_us(prev_time) AS gap,
             coalesce(epoch_us(created_at) - epoch_us(prev_time) < 300000000, FALSE) AS flagged
      FROM o)
, miss AS (SELECT count(*) AS n, sum(t.amount) AS amt FROM txn_log t WHERE t.status = 'SUCCESS'
           AND NOT EXISTS (SELECT 1 FROM settlements p WHERE p.transaction_id = t.transaction_id)),
mism AS (SELECT count(*) AS n, sum(abs(t.amount - p.processed_amount)) AS amt
         FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id WHERE t.amount <> p.processed_amount),
conf AS (SELECT count(*) AS n, sum(t.amount) AS amt FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id
         WHERE t.status = 'SUCCESS' AND p.payment_status = 'FAILED'),
dup AS (SELECT count(*) AS n, sum(amount) AS amt FROM f WHERE flagged)
SELECT 'Missing Payments' AS issue, n::BIGINT AS issue_count, amt::DECIMAL(23,2) AS exposure_inr FROM miss
UNION ALL SELECT 'Amount Mismatches', n::BIGINT, amt::DECIMAL(23,2) FROM mism
UNION ALL SELECT 'Status Conflicts', n::BIGINT, amt::DECIMAL(23,2) FROM conf
UNION ALL SELECT 'Suspected Duplicates', n::BIGINT, amt::DECIMAL(23,2) FROM dup
UNION ALL SELECT 'Total', (miss.n + mism.n + conf.n + dup.n)::BIGINT,
                 (coalesce(miss.amt, 0) + coalesce(mism.amt, 0))::DECIMAL(23,2)
FROM miss, mism, conf, dup
