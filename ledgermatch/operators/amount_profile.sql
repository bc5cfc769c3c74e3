WITH a AS (SELECT count(*) FILTER (WHERE amount <= 0) AS bad, min(amount) AS lo, max(amount) AS hi,
                  sum((amount * 100)::HUGEINT) AS cents, count(amount) AS n FROM txn_log)
SELECT bad::BIGINT AS invalid_amounts, lo::DECIMAL(12,2) AS min_amount, hi::DECIMAL(12,2) AS max_amount,
       CASE WHEN n > 0 THEN (sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(20,0) / 100 END::DECIMAL(16,2)
         AS avg_amount
FROM a
