WITH s AS (SELECT transaction_id, min(processed_at) AS processed_at FROM settlements
           WHERE processed_at IS NOT NULL GROUP BY transaction_id),
r AS (
  SELECT epoch_us(s.processed_at) - epoch_us(t.created_at) AS delay, EXISTS (
    SELECT 1 FROM txn_log n WHERE n.user_id = t.user_id AND n.amount = t.amount AND n.transaction_id <> t.transaction_id
      AND n.created_at > t.created_at AND n.created_at < t.created_at + INTERVAL 300 SECOND) AS retried
  FROM txn_log t JOIN s USING (transaction_id) WHERE t.created_at IS NOT NULL)
SELECT CASE WHEN delay > 60000000 THEN 'High Delay' WHEN delay > 30000000 THEN 'Moderate Delay' ELSE 'Normal' END AS delay_category,
       count(*)::BIGINT AS payments, count(*) FILTER (WHERE retried)::BIGINT AS retried,
       ((count(*) FILTER (WHERE retried) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS retry_rate_pct
FROM r GROUP BY 1
