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
, base AS (SELECT user_id, count(*) AS transactions, count(*) FILTER (WHERE status = 'FAILED') AS failed,
                  count(*) FILTER (WHERE flagged) AS dups FROM f GROUP BY user_id),
miss AS (SELECT t.user_id, count(*) AS n FROM txn_log t WHERE t.status = 'SUCCESS'
         AND NOT EXISTS (SELECT 1 FROM settlements p WHERE p.transaction_id = t.transaction_id) GROUP BY 1),
mism AS (SELECT t.user_id, count(*) AS n FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id
         WHERE t.amount <> p.processed_amount GROUP BY 1),
conf AS (SELECT t.user_id, count(*) AS n FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id
         WHERE t.status = 'SUCCESS' AND p.payment_status = 'FAILED' GROUP BY 1)
SELECT b.user_id, b.transactions::BIGINT AS transactions, b.failed::BIGINT AS failed,
       coalesce(miss.n, 0)::BIGINT AS missing_payments, coalesce(mism.n, 0)::BIGINT AS amount_mismatches,
       coalesce(conf.n, 0)::BIGINT AS status_conflicts, b.dups::BIGINT AS suspected_duplicates
FROM base b
LEFT JOIN miss ON b.user_id IS NOT DISTINCT FROM miss.user_id
LEFT JOIN mism ON b.user_id IS NOT DISTINCT FROM mism.user_id
LEFT JOIN conf ON b.user_id IS NOT DISTINCT FROM conf.user_id
