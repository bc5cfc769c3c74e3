WITH c AS (SELECT transaction_id, user_id, amount, created_at FROM txn_log
           WHERE status = 'SUCCESS' AND created_at IS NOT NULL),
f AS (SELECT k.transaction_id, k.created_at,
             bool_or(p.processed_at IS NOT NULL
                     AND epoch_us(p.processed_at) - epoch_us(k.created_at) <= 3600000000) AS on_time,
             min(p.processed_at) AS first_processed_at
      FROM (SELECT DISTINCT transaction_id, created_at FROM c WHERE transaction_id IS NOT NULL) k
      JOIN settlements p ON k.transaction_id = p.transaction_id
      GROUP BY 1, 2)
SELECT c.transaction_id, c.user_id, c.amount, c.created_at, f.first_processed_at,
       CASE WHEN f.transaction_id IS NULL THEN 'Missing Payment' ELSE 'Late Settlement' END AS outcome
FROM c LEFT JOIN f ON c.transaction_id = f.transaction_id AND c.created_at = f.created_at
WHERE NOT coalesce(f.on_time, FALSE)
