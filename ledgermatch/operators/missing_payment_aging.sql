WITH m AS (SELECT t.* FROM txn_log t WHERE t.status = 'SUCCESS'
           AND NOT EXISTS (SELECT 1 FROM settlements p WHERE p.transaction_id = t.transaction_id)),
d AS (SELECT *, (epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(created_at)) // 86400000000 AS days FROM m)
SELECT CASE WHEN created_at IS NULL THEN NULL WHEN days < 1 THEN '0-1 days' WHEN days < 7 THEN '1-7 days'
            WHEN days < 30 THEN '7-30 days' ELSE '30+ days' END AS age_band,
       count(*)::BIGINT AS missing_count, sum(amount)::DECIMAL(22,2) AS missing_amount_inr
FROM d GROUP BY 1
