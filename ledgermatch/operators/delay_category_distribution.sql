WITH m AS (SELECT t.*, p.payment_id, p.processed_amount, p.payment_status, p.processed_at,
                  epoch_us(p.processed_at) - epoch_us(t.created_at) AS us
           FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id)
, g AS (SELECT upi_app,
               CASE WHEN us > 60000000 THEN 'High Delay' WHEN us > 30000000 THEN 'Moderate Delay' ELSE 'Normal' END
                 AS delay_category, count(*) AS n
        FROM m GROUP BY ALL)
SELECT upi_app, delay_category, n::BIGINT AS pair_count,
       ((20000 * n + sum(n) OVER (PARTITION BY upi_app)) // (2 * sum(n) OVER (PARTITION BY upi_app))) / 100.0
         AS pct_of_app
FROM g
