WITH m AS (SELECT transaction_id, count(*) AS n, sum(processed_amount) AS amt FROM settlements
           WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2),
l AS (SELECT transaction_id, count(*) AS n FROM txn_log WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT m.transaction_id, m.n::BIGINT AS settlement_count, m.amt::DECIMAL(22,2) AS total_processed_inr,
       coalesce(l.n, 0)::BIGINT AS log_rows
FROM m LEFT JOIN l ON m.transaction_id = l.transaction_id
