WITH v AS (
  SELECT payment_id, 0 AS version, 'BASE' AS op, transaction_id, processed_amount, payment_status, processed_at,
         NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS change_id FROM settlements
  UNION ALL
  SELECT DISTINCT payment_id, version, op, transaction_id, processed_amount, payment_status, processed_at, changed_at, change_id
  FROM settlement_changes WHERE version > 0),
h AS (SELECT v.*, (SELECT min(w.valid_from) FROM v w WHERE w.payment_id = v.payment_id AND w.version > 0 AND (v.version = 0
                   OR (w.version, w.valid_from, w.change_id) > (v.version, v.valid_from, v.change_id))) AS valid_to FROM v)
SELECT payment_id, version, transaction_id, processed_amount, payment_status, processed_at, valid_from, valid_to
FROM h WHERE op <> 'DELETE' AND (valid_to IS NULL OR valid_from IS NULL OR valid_to > valid_from)
