WITH e AS (SELECT DISTINCT * FROM settlement_changes),
w AS (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY version DESC, changed_at DESC, change_id DESC) AS rk
      FROM e),
win AS (SELECT * FROM w WHERE rk = 1 AND version > 0),
cur AS (
  SELECT coalesce(win.payment_id, s.payment_id) AS payment_id,
         CASE WHEN win.payment_id IS NOT NULL THEN win.transaction_id ELSE s.transaction_id END AS transaction_id,
         CASE WHEN win.payment_id IS NOT NULL THEN win.processed_amount ELSE s.processed_amount END AS processed_amount,
         CASE WHEN win.payment_id IS NOT NULL THEN win.payment_status ELSE s.payment_status END AS payment_status,
         CASE WHEN win.payment_id IS NOT NULL THEN win.processed_at ELSE s.processed_at END AS processed_at
  FROM settlements s FULL OUTER JOIN win ON s.payment_id = win.payment_id
  WHERE win.op IS NULL OR win.op <> 'DELETE')
SELECT * FROM cur
