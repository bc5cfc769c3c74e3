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
SELECT transaction_id, prev_id AS prev_transaction_id, user_id, amount, created_at,
       ((gap + 500000) // 1000000)::BIGINT AS seconds_apart
FROM f WHERE flagged AND status = 'SUCCESS' AND prev_status = 'SUCCESS'
