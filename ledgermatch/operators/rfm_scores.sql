WITH u AS (
  SELECT user_id, count(*) AS frequency, sum(CASE WHEN status = 'SUCCESS' THEN amount END) AS monetary,
         max(created_at) AS last_txn_date,
         (epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(max(created_at))) // 86400000000 AS recency_days,
         count(*) FILTER (WHERE status = 'FAILED') AS failed_txns,
         ((20000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) AS rate_bp
  FROM txn_log GROUP BY user_id),
sc AS (SELECT *, ntile(5) OVER (ORDER BY recency_days NULLS LAST, user_id NULLS LAST) AS recency_score,
              ntile(5) OVER (ORDER BY frequency NULLS LAST, user_id NULLS LAST) AS frequency_score,
              ntile(5) OVER (ORDER BY monetary NULLS LAST, user_id NULLS LAST) AS monetary_score FROM u),
lab AS (SELECT *, (6 - recency_score) + frequency_score + monetary_score AS rfm_total,
               CASE WHEN 6 - recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Champion'
                    WHEN 6 - recency_score >= 3 AND frequency_score >= 3 THEN 'Loyal User'
                    WHEN 6 - recency_score >= 3 THEN 'New User' ELSE 'At Risk' END AS user_segment FROM sc)
SELECT user_id, frequency::BIGINT AS frequency, monetary::DECIMAL(22,2) AS monetary, last_txn_date,
       recency_days::BIGINT AS recency_days, failed_txns::BIGINT AS failed_txns, rate_bp / 100.0 AS personal_fail_rate,
       recency_score::INTEGER AS recency_score, frequency_score::INTEGER AS frequency_score,
       monetary_score::INTEGER AS monetary_score, rfm_total::INTEGER AS rfm_total, user_segment
FROM lab
