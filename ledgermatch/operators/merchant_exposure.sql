WITH base AS (SELECT receiver_upi, count(*) AS transactions, sum(CASE WHEN status = 'SUCCESS' THEN amount END) AS vol
              FROM txn_log GROUP BY 1),
miss AS (SELECT t.receiver_upi, count(*) AS n, sum(t.amount) AS amt FROM txn_log t WHERE t.status = 'SUCCESS'
         AND NOT EXISTS (SELECT 1 FROM settlements p WHERE p.transaction_id = t.transaction_id) GROUP BY 1),
mism AS (SELECT t.receiver_upi, count(*) AS n, sum(abs(t.amount - p.processed_amount)) AS amt
         FROM txn_log t JOIN settlements p ON t.transaction_id = p.transaction_id
         WHERE t.amount <> p.processed_amount GROUP BY 1)
SELECT b.receiver_upi, b.transactions::BIGINT AS transactions, b.vol::DECIMAL(22,2) AS successful_volume_inr,
       coalesce(miss.n, 0)::BIGINT AS missing_count, miss.amt::DECIMAL(22,2) AS missing_amount_inr,
       coalesce(mism.n, 0)::BIGINT AS mismatch_count, mism.amt::DECIMAL(23,2) AS abs_variance_inr
FROM base b
LEFT JOIN miss ON b.receiver_upi IS NOT DISTINCT FROM miss.receiver_upi
LEFT JOIN mism ON b.receiver_upi IS NOT DISTINCT FROM mism.receiver_upi
