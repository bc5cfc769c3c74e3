WITH RECURSIVE r AS (
  SELECT transaction_id, user_id, amount, created_at FROM txn_log
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND transaction_id IS NOT NULL AND created_at IS NOT NULL),
pairs AS (
  SELECT DISTINCT a.transaction_id AS x, b.transaction_id AS y, a.user_id, a.amount
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.amount = b.amount AND a.transaction_id < b.transaction_id
  WHERE abs(epoch_us(b.created_at) - epoch_us(a.created_at)) < 300000000),
edges AS (SELECT x AS a, y AS b FROM pairs UNION SELECT y, x FROM pairs),
reach(node, other) AS (
  SELECT a, a FROM edges
  UNION
  SELECT reach.node, edges.b FROM reach JOIN edges ON reach.other = edges.a),
comp AS (SELECT node, min(other) AS burst_id FROM reach GROUP BY node),
sizes AS (SELECT burst_id, count(*) AS burst_size FROM comp GROUP BY burst_id),
shared AS (SELECT c.burst_id, min(p.user_id) AS user_id, min(p.amount) AS amount
           FROM pairs p JOIN comp c ON p.x = c.node GROUP BY c.burst_id)
SELECT c.node AS transaction_id, c.burst_id, s.burst_size::BIGINT AS burst_size, sh.user_id,
       sh.amount::DECIMAL(12,2) AS amount
FROM comp c JOIN sizes s USING (burst_id) JOIN shared sh USING (burst_id)
WHERE s.burst_size >= 2
