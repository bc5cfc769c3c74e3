WITH t AS (
  SELECT count(*) FILTER (WHERE transaction_id IS NULL) AS txn_pk_null,
         count(*) FILTER (WHERE user_id IS NULL OR amount IS NULL OR created_at IS NULL) AS txn_not_null,
         count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('SUCCESS', 'FAILED', 'PENDING')) AS txn_status_domain,
         count(*) FILTER (WHERE length(transaction_id) > 50 OR length(user_id) > 50 OR length(sender_upi) > 100
                  OR length(receiver_upi) > 100 OR length(currency) > 3 OR length(status) > 20
                  OR length(upi_app) > 50 OR length(bank) > 50 OR length(category) > 50
                  OR length(device_type) > 20 OR length(city) > 50) AS txn_length
  FROM txn_log),
p AS (
  SELECT count(*) FILTER (WHERE payment_id IS NULL) AS pay_pk_null,
         count(*) FILTER (WHERE payment_status IS NOT NULL AND payment_status NOT IN ('SUCCESS', 'FAILED', 'PENDING')) AS pay_status_domain,
         count(*) FILTER (WHERE length(payment_id) > 50 OR length(transaction_id) > 50 OR length(payment_status) > 20) AS pay_length
  FROM settlements),
tr AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM txn_log WHERE transaction_id IS NOT NULL
       GROUP BY transaction_id HAVING count(*) > 1)),
pr AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM settlements WHERE payment_id IS NOT NULL
       GROUP BY payment_id HAVING count(*) > 1)),
fk AS (SELECT count(*) AS v FROM settlements s WHERE s.transaction_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM txn_log x WHERE x.transaction_id = s.transaction_id))
SELECT 'txn_pk_null' AS rule, txn_pk_null::BIGINT AS violations FROM t
UNION ALL SELECT 'txn_pk_repeat', v::BIGINT FROM tr
UNION ALL SELECT 'txn_not_null', txn_not_null::BIGINT FROM t
UNION ALL SELECT 'txn_status_domain', txn_status_domain::BIGINT FROM t
UNION ALL SELECT 'txn_length', txn_length::BIGINT FROM t
UNION ALL SELECT 'pay_pk_null', pay_pk_null::BIGINT FROM p
UNION ALL SELECT 'pay_pk_repeat', v::BIGINT FROM pr
UNION ALL SELECT 'pay_status_domain', pay_status_domain::BIGINT FROM p
UNION ALL SELECT 'pay_length', pay_length::BIGINT FROM p
UNION ALL SELECT 'pay_fk', v::BIGINT FROM fk
