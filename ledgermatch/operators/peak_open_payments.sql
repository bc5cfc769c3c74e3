WITH e AS (SELECT transaction_id, min(processed_at) AS ended FROM settlements GROUP BY transaction_id),
s AS (SELECT DISTINCT t.transaction_id, t.bank, t.created_at, e.ended FROM txn_log t JOIN e USING (transaction_id)
      WHERE e.ended > t.created_at AND t.created_at::DATE <> DATE '1970-01-01'),
c AS (SELECT a.transaction_id, a.bank, a.created_at, count(*) AS n
      FROM s a JOIN s b ON a.bank IS NOT DISTINCT FROM b.bank AND b.created_at <= a.created_at AND b.ended > a.created_at
      GROUP BY a.transaction_id, a.bank, a.created_at)
SELECT bank, created_at::DATE AS txn_date, count(*)::BIGINT AS opened, max(n)::BIGINT AS peak_open,
       (array_agg(created_at ORDER BY n DESC, created_at))[1] AS peak_at
FROM c GROUP BY bank, created_at::DATE
