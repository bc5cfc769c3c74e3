WITH g AS (SELECT receiver_upi, count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) AS total, CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE status = 'FAILED') + count(*)) // (2 * count(*))) / 100.0 END AS failure_rate_pct
           FROM txn_log WHERE receiver_upi IS NOT NULL GROUP BY receiver_upi)
SELECT row_number() OVER (ORDER BY failed DESC, receiver_upi)::INTEGER AS rank, receiver_upi, failed::BIGINT AS failed,
       total::BIGINT AS total, failure_rate_pct
FROM g ORDER BY failed DESC, receiver_upi LIMIT 20
