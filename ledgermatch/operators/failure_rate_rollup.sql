SELECT CASE grouping(upi_app, bank) WHEN 0 THEN 'app_bank' WHEN 1 THEN 'app' WHEN 2 THEN 'bank' ELSE 'all' END
         AS level,
       upi_app, bank, count(*)::BIGINT AS total, count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 100.0 END AS failure_rate_pct
FROM txn_log GROUP BY GROUPING SETS ((upi_app, bank), (upi_app), (bank), ())
