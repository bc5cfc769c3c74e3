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
, pf AS (SELECT transaction_id, count(*) AS n, min(processed_amount) AS lo, max(processed_amount) AS hi,
                max(processed_at) AS last_at, bool_or(coalesce(payment_status = 'FAILED', FALSE)) AS any_failed
         FROM settlements WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
x AS (SELECT f.transaction_id, f.user_id, f.amount, f.status, f.created_at,
             pf.n IS NOT NULL AS has_payment,
             pf.n IS NULL AND coalesce(f.status = 'SUCCESS', FALSE) AS missing_payment,
             coalesce(pf.lo <> f.amount OR pf.hi <> f.amount, FALSE) AS amount_mismatch,
             coalesce(f.status = 'SUCCESS', FALSE) AND coalesce(pf.any_failed, FALSE) AS status_conflict,
             coalesce(epoch_us(pf.last_at) - epoch_us(f.created_at) > 60000000, FALSE) AS high_delay,
             f.flagged AS suspected_duplicate
      FROM f LEFT JOIN pf ON f.transaction_id = pf.transaction_id)
SELECT *, (missing_payment::INTEGER + amount_mismatch::INTEGER + status_conflict::INTEGER + high_delay::INTEGER
           + suspected_duplicate::INTEGER)::INTEGER AS anomaly_count
FROM x
