WITH d AS (
  SELECT 'upi_app' AS report, upi_app AS dim_value, status FROM txn_log
  UNION ALL SELECT 'bank', bank, status FROM txn_log
  UNION ALL SELECT 'hour', hour(created_at)::VARCHAR, status FROM txn_log
  UNION ALL SELECT 'weekday', dayofweek(created_at)::VARCHAR, status FROM txn_log
  UNION ALL SELECT 'amount_band', CASE WHEN amount < 1000 THEN '< ₹1,000' WHEN amount < 5000 THEN '₹1,000 – ₹5,000'
            WHEN amount < 10000 THEN '₹5,000 – ₹10,000' WHEN amount < 50000 THEN '₹10,000 – ₹50,000'
            ELSE '> ₹50,000' END, status FROM txn_log
  UNION ALL SELECT 'city', city, status FROM txn_log
  UNION ALL SELECT 'category', category, status FROM txn_log)
SELECT report, dim_value, count(*)::BIGINT AS total, count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
       CASE WHEN report = 'category' THEN ((2000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 10.0
            ELSE ((20000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 100.0 END AS failure_rate_pct
FROM d GROUP BY report, dim_value
