WITH f AS (
  SELECT upi_app, bank, amount, EXISTS (
    SELECT 1 FROM txn_log s WHERE s.status = 'SUCCESS' AND s.user_id = t.user_id AND s.amount = t.amount
      AND s.created_at >= t.created_at AND s.created_at < t.created_at + INTERVAL 300 SECOND) AS recovered
  FROM txn_log t WHERE status = 'FAILED')
SELECT upi_app, bank, count(*)::BIGINT AS failed, count(*) FILTER (WHERE recovered)::BIGINT AS recovered,
       ((count(*) FILTER (WHERE recovered) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS recovery_rate_pct,
       (sum(amount) FILTER (WHERE NOT recovered))::DECIMAL(22,2) AS lost_amount_inr
FROM f GROUP BY upi_app, bank
