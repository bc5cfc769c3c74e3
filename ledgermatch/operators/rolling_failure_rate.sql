WITH d AS (SELECT created_at::DATE AS txn_date, count(*) AS total, count(*) FILTER (WHERE status = 'FAILED') AS failed
           FROM txn_log GROUP BY 1),
w AS (SELECT *, avg(100.0 * failed / total) OVER (ORDER BY txn_date NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
                  AS m FROM d)
SELECT txn_date, total::BIGINT AS total, failed::BIGINT AS failed,
       ((20000 * failed + total) // (2 * total)) / 100.0 AS daily_fail_pct,
       round(round(m, 9), 2) AS rolling_7d_fail_rate
FROM w ORDER BY txn_date NULLS LAST
