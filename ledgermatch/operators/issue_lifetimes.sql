WITH v AS (
  SELECT payment_id, 0 AS version, 'BASE' AS op, transaction_id, processed_amount, payment_status, processed_at,
         NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS change_id FROM settlements
  UNION ALL
  SELECT DISTINCT payment_id, version, op, transaction_id, processed_amount, payment_status, processed_at, changed_at, change_id
  FROM settlement_changes WHERE version > 0),
h AS (SELECT v.*, (SELECT min(w.valid_from) FROM v w WHERE w.payment_id = v.payment_id AND w.version > 0 AND (v.version = 0
                   OR (w.version, w.valid_from, w.change_id) > (v.version, v.valid_from, v.change_id))) AS valid_to FROM v),
history AS (SELECT payment_id, version, transaction_id, processed_amount, payment_status, processed_at, valid_from, valid_to
FROM h WHERE op <> 'DELETE' AND (valid_to IS NULL OR valid_from IS NULL OR valid_to > valid_from)),
x AS (SELECT transaction_id, amount, bool_or(status IS NOT DISTINCT FROM 'SUCCESS') AS ok FROM txn_log WHERE transaction_id IS NOT NULL GROUP BY ALL),
i AS (SELECT x.transaction_id, x.amount, 'Status Conflict' AS issue_type, y.* EXCLUDE (transaction_id) FROM x JOIN history y USING (transaction_id)
      WHERE ok AND payment_status = 'FAILED'
      UNION ALL SELECT x.transaction_id, x.amount, 'Amount Mismatch', y.* EXCLUDE (transaction_id) FROM x JOIN history y USING (transaction_id)
      WHERE x.amount <> y.processed_amount),
-- The first version of a stretch follows no version that shows the issue; the last is followed by none.
a AS (SELECT *, NOT EXISTS (SELECT 1 FROM i b WHERE b.transaction_id = i.transaction_id AND b.amount IS NOT DISTINCT FROM i.amount
                            AND b.payment_id = i.payment_id AND b.issue_type = i.issue_type AND b.valid_to = i.valid_from) AS first,
             NOT EXISTS (SELECT 1 FROM i b WHERE b.transaction_id = i.transaction_id AND b.amount IS NOT DISTINCT FROM i.amount
                         AND b.payment_id = i.payment_id AND b.issue_type = i.issue_type AND b.valid_from = i.valid_to) AS last FROM i)
SELECT o.transaction_id, o.amount, o.payment_id, o.issue_type, coalesce(o.valid_from, o.processed_at) AS opened_at,
       nullif(min(coalesce(c.valid_to, TIMESTAMP '9999-12-31')), TIMESTAMP '9999-12-31') AS resolved_at
FROM a o JOIN a c ON c.last AND c.transaction_id = o.transaction_id AND c.amount IS NOT DISTINCT FROM o.amount
     AND c.payment_id = o.payment_id AND c.issue_type = o.issue_type AND c.version >= o.version
WHERE o.first GROUP BY o.transaction_id, o.amount, o.payment_id, o.issue_type, o.version, o.valid_from, o.processed_at
