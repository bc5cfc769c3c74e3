WITH u AS (SELECT user_id, date_trunc('month', created_at)::DATE AS am FROM txn_log WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(am) AS cm FROM u GROUP BY user_id)
SELECT c.cm::TIMESTAMP AS cohort_month,
       (((year(u.am) - year(c.cm)) * 12 + month(u.am) - month(c.cm)) % 12)::INTEGER AS months_since_first,
       count(DISTINCT u.user_id)::BIGINT AS active_users
FROM u JOIN c USING (user_id) GROUP BY 1, 2 ORDER BY 1, 2
