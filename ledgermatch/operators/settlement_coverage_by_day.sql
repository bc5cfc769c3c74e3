WITH ok AS (SELECT transaction_id, created_at FROM txn_log WHERE status = 'SUCCESS'),
f AS (SELECT k.transaction_id, k.created_at,
             bool_or(coalesce(epoch_us(p.processed_at) - epoch_us(k.created_at) <= 60000000, FALSE)) AS fast
      FROM (SELECT DISTINCT transaction_id, created_at FROM ok WHERE transaction_id IS NOT NULL) k
      JOIN settlements p ON k.transaction_id = p.transaction_id GROUP BY 1, 2),
r AS (SELECT ok.created_at::DATE AS txn_date, f.fast
      FROM ok LEFT JOIN f ON ok.transaction_id = f.transaction_id AND ok.created_at IS NOT DISTINCT FROM f.created_at),
g AS (SELECT txn_date, count(*) AS n, count(*) FILTER (WHERE fast IS NOT NULL) AS s,
             count(*) FILTER (WHERE fast) AS w FROM r GROUP BY 1)
SELECT txn_date, n::BIGINT AS successful, s::BIGINT AS settled, w::BIGINT AS settled_within_sla,
       ((20000 * s + n) // (2 * n)) / 100.0 AS settled_pct, ((20000 * w + n) // (2 * n)) / 100.0 AS sla_pct
FROM g
