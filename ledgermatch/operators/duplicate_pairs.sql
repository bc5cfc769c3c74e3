WITH r AS (SELECT transaction_id, user_id, amount, created_at FROM txn_log
           WHERE user_id IS NOT NULL AND amount IS NOT NULL AND transaction_id IS NOT NULL AND created_at IS NOT NULL),
p AS (SELECT a.transaction_id AS original_txn, b.transaction_id AS duplicate_txn, a.user_id, a.amount,
             a.created_at AS original_time, b.created_at AS duplicate_time,
             epoch_us(b.created_at) - epoch_us(a.created_at) AS us
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.amount = b.amount AND a.transaction_id < b.transaction_id
      WHERE abs(epoch_us(b.created_at) - epoch_us(a.created_at)) < 300000000)
SELECT original_txn, duplicate_txn, user_id, amount, original_time, duplicate_time,
       ((sign(us) * ((abs(us) + 300000) // 600000))::DECIMAL(20,0) / 100)::DECIMAL(10,2) AS minutes_apart
FROM p
