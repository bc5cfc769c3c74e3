WITH u AS (SELECT * FROM settlements s WHERE NOT EXISTS (SELECT 1 FROM txn_log t WHERE t.transaction_id = s.transaction_id)),
m AS (SELECT DISTINCT transaction_id, user_id, amount, created_at FROM txn_log t
      WHERE status = 'SUCCESS' AND NOT EXISTS (SELECT 1 FROM settlements s WHERE s.transaction_id = t.transaction_id)),
c AS (SELECT u.payment_id, u.processed_amount, u.payment_status, u.processed_at, m.transaction_id, m.user_id, m.created_at, m.amount,
             row_number() OVER (PARTITION BY u.payment_id ORDER BY m.created_at DESC NULLS LAST, m.transaction_id NULLS LAST, m.user_id NULLS LAST) AS rk,
             count(m.amount) OVER (PARTITION BY u.payment_id) AS n
      FROM u LEFT JOIN m ON m.amount = u.processed_amount AND m.created_at <= u.processed_at
                        AND m.created_at >= u.processed_at - INTERVAL 300 SECOND)
SELECT payment_id, processed_amount, payment_status, processed_at, n::BIGINT AS candidate_count,
       transaction_id AS suggested_transaction_id, user_id AS suggested_user_id, created_at AS suggested_created_at
FROM c WHERE rk = 1
