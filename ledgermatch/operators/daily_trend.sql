WITH d AS (SELECT created_at::DATE AS txn_date, count(*) AS total_txns, count(*) FILTER (WHERE status = 'SUCCESS') AS successful,
                  count(*) FILTER (WHERE status = 'FAILED') AS failed, sum(CASE WHEN status = 'SUCCESS' THEN amount END) AS vol
           FROM txn_log GROUP BY 1),
w AS (SELECT *, sum(total_txns) OVER r AS s7, count(*) OVER r AS k7, lag(total_txns) OVER o AS prev
      FROM d WINDOW r AS (ORDER BY txn_date NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
                    o AS (ORDER BY txn_date NULLS LAST))
SELECT txn_date, total_txns::BIGINT AS total_txns, successful::BIGINT AS successful, failed::BIGINT AS failed,
       vol::DECIMAL(22,2) AS successful_volume_inr, ((20 * s7 + k7) // (2 * k7)) / 10.0 AS rolling_7d_avg_txns,
       prev::BIGINT AS prev_day_txns, (total_txns - prev)::BIGINT AS day_over_day_change
FROM w ORDER BY txn_date NULLS LAST
