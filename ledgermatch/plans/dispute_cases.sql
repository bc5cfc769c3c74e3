WITH c AS (SELECT DISTINCT transaction_id, user_id, amount, created_at FROM txn_log WHERE status = 'SUCCESS' AND amount > 0),
p AS (SELECT transaction_id, count(*) AS n, count(*) FILTER (WHERE payment_status = 'SUCCESS') AS good,
             count(*) FILTER (WHERE payment_status = 'FAILED') AS bad,
             coalesce(sum(processed_amount) FILTER (WHERE payment_status = 'SUCCESS'), 0) AS paid
      FROM settlements WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
j AS (SELECT c.*, n, good, bad, paid FROM c LEFT JOIN p ON c.transaction_id = p.transaction_id),
f AS (SELECT * FROM j WHERE good > 0 AND paid >= amount),
r AS (SELECT *, CASE WHEN n IS NULL THEN 'Missing Payment' WHEN good = 0 AND bad > 0 THEN 'Status Conflict'
                     WHEN good > 0 AND paid < amount THEN 'Short Settlement'
                     WHEN good > 0 AND EXISTS (SELECT 1 FROM f WHERE f.user_id = j.user_id AND f.amount = j.amount
                          AND f.created_at > j.created_at - INTERVAL 300 SECOND AND (f.created_at < j.created_at
                              OR f.created_at = j.created_at AND f.transaction_id < j.transaction_id)) THEN 'Double Charge' END AS case_reason
      FROM j)
SELECT transaction_id, user_id, amount, created_at, case_reason,
       (amount - CASE WHEN case_reason = 'Short Settlement' THEN paid ELSE 0 END)::DECIMAL(23,2) AS disputed_inr
FROM r WHERE case_reason IS NOT NULL
