SELECT hour(created_at)::INTEGER AS hour_of_day, count(*)::BIGINT AS total_transactions,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed_count, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 100.0 END AS failure_rate_pct,
       CASE WHEN hour(created_at) BETWEEN 7 AND 10 THEN 'Morning Peak'
            WHEN hour(created_at) BETWEEN 12 AND 14 THEN 'Afternoon Peak'
            WHEN hour(created_at) BETWEEN 19 AND 22 THEN 'Evening Peak' ELSE 'Off-Peak' END AS time_segment
FROM txn_log GROUP BY hour(created_at) ORDER BY failed_count DESC
