WITH c AS (SELECT transaction_id AS id, CASE WHEN transaction_id IS NULL THEN row_number() OVER () END AS own, coalesce(amount, 0) AS m
           FROM (SELECT DISTINCT * FROM txn_log WHERE status = 'SUCCESS')),
p AS (SELECT transaction_id AS id, CASE WHEN transaction_id IS NULL THEN -row_number() OVER () END AS own, coalesce(processed_amount, 0) AS m
      FROM settlements WHERE payment_status = 'SUCCESS'),
s AS (SELECT id, own, sum(m) FILTER (WHERE side = 'c') AS charged, sum(m) FILTER (WHERE side = 'p') AS settled
      FROM (SELECT 'c' AS side, * FROM c UNION ALL SELECT 'p', * FROM p) GROUP BY id, own),
k AS (SELECT CASE WHEN settled IS NULL THEN 'Charged Only' WHEN charged IS NULL THEN 'Settled Only'
                  WHEN charged = settled THEN 'Equal' ELSE 'Different' END AS balance_class, charged, settled FROM s)
SELECT balance_class, count(k.balance_class)::BIGINT AS transaction_count, coalesce(sum(charged), 0)::DECIMAL(22,2) AS charged_inr,
       coalesce(sum(settled), 0)::DECIMAL(22,2) AS settled_inr,
       (coalesce(sum(charged), 0) - coalesce(sum(settled), 0))::DECIMAL(23,2) AS difference_inr
FROM (VALUES ('Charged Only'), ('Settled Only'), ('Equal'), ('Different')) v(balance_class) LEFT JOIN k USING (balance_class)
GROUP BY balance_class
