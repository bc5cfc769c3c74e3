WITH m AS (SELECT t.*, p.payment_id, p.processed_amount, p.payment_status, p.processed_at,
                  epoch_us(p.processed_at) - epoch_us(t.created_at) AS us
           FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id)
, r AS (SELECT upi_app, us, row_number() OVER (PARTITION BY upi_app ORDER BY us) AS rk,
               count(*) OVER (PARTITION BY upi_app) AS n
        FROM m WHERE us IS NOT NULL)
SELECT upi_app, max(n)::BIGINT AS settled_pairs,
       max(CASE WHEN rk = (n + 1) // 2 THEN us END) / 1000000.0 AS p50_sec,
       max(CASE WHEN rk = (9 * n + 9) // 10 THEN us END) / 1000000.0 AS p90_sec,
       max(CASE WHEN rk = (99 * n + 99) // 100 THEN us END) / 1000000.0 AS p99_sec
FROM r GROUP BY upi_app
