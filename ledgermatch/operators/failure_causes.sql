WITH t AS (SELECT upi_app, bank, hour(created_at)::VARCHAR AS hour, (status IS NOT DISTINCT FROM 'FAILED')::INT AS f,
                  CASE WHEN amount < 1000 THEN '< ₹1,000' WHEN amount < 5000 THEN '₹1,000 – ₹5,000'
                       WHEN amount < 10000 THEN '₹5,000 – ₹10,000' WHEN amount < 50000 THEN '₹10,000 – ₹50,000'
                       ELSE '> ₹50,000' END AS amount_band FROM txn_log),
r AS (SELECT 'upi_app' AS cause, upi_app AS dim_value, f, avg(f) OVER (PARTITION BY bank, hour, amount_band) AS e FROM t
      UNION ALL SELECT 'bank', bank, f, avg(f) OVER (PARTITION BY upi_app, hour, amount_band) FROM t
      UNION ALL SELECT 'hour', hour, f, avg(f) OVER (PARTITION BY upi_app, bank, amount_band) FROM t
      UNION ALL SELECT 'amount_band', amount_band, f, avg(f) OVER (PARTITION BY upi_app, bank, hour) FROM t)
SELECT cause, dim_value, count(*)::BIGINT AS total, sum(f)::BIGINT AS failed, sum(e) AS expected_failed,
       CASE WHEN sum(e) > 0 THEN sum(f) / sum(e) END AS failure_ratio
FROM r GROUP BY cause, dim_value
