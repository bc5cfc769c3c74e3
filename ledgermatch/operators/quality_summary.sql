WITH a AS (
  SELECT count(*) AS total_raw,
         count(*) FILTER (WHERE transaction_id IS NOT NULL AND amount > 0 AND status IN ('SUCCESS', 'FAILED', 'PENDING')) AS total_clean,
         count(*) FILTER (WHERE amount <= 0) AS zero_neg_amounts, count(*) FILTER (WHERE status IS NULL) AS null_statuses
  FROM txn_log)
SELECT total_raw::BIGINT AS total_raw, total_clean::BIGINT AS total_clean,
       (total_raw - total_clean)::BIGINT AS records_excluded, zero_neg_amounts::BIGINT AS zero_neg_amounts,
       null_statuses::BIGINT AS null_statuses
FROM a
