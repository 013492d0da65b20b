-- Credit sales and payments replayed per customer in time order under the credit-limit rule (recursive fold).
WITH RECURSIVE ev AS (
  SELECT customer_id, ts, kind, event_id, amount, online,
         row_number() OVER (PARTITION BY customer_id ORDER BY ts, kind, event_id) AS rn
  FROM (SELECT customer_id, CAST(created_at AS TIMESTAMP) AS ts, 1 AS kind, sale_id AS event_id, total AS amount,
               channel = 'ONLINE' AS online
        FROM tickets WHERE payment_type = 'CREDIT' AND customer_id IS NOT NULL AND refund_of_sale_id IS NULL
          AND status IN ('VALIDEE', 'EN_CONFLIT', 'AVOIR_EMIS')
        UNION ALL
        SELECT customer_id, CAST(paid_date AS TIMESTAMP), 0, payment_id, amount, CAST(NULL AS BOOLEAN)
        FROM customer_payments WHERE status = 'PAID' AND paid_date IS NOT NULL) x),
lim AS (SELECT e.*, coalesce(c.credit_limit, 0) AS lim FROM ev e LEFT JOIN customers c USING (customer_id)),
fold(customer_id, rn, balance, kind, event_id, before, accepted) AS (
  SELECT DISTINCT customer_id, CAST(0 AS BIGINT), CAST(0 AS DECIMAL(22,2)), -1, CAST(NULL AS BIGINT), CAST(NULL AS DECIMAL(22,2)), CAST(NULL AS BOOLEAN)
  FROM lim
  UNION ALL
  SELECT l.customer_id, l.rn,
         CAST(CASE WHEN l.kind = 0 THEN greatest(f.balance - l.amount, 0)
                   WHEN l.online AND l.lim > 0 AND f.balance + l.amount > l.lim THEN f.balance
                   ELSE f.balance + l.amount END AS DECIMAL(22,2)),
         l.kind, l.event_id, f.balance,
         CASE WHEN l.kind = 1 THEN NOT (l.online AND l.lim > 0 AND f.balance + l.amount > l.lim) END
  FROM fold f JOIN lim l ON l.customer_id = f.customer_id AND l.rn = f.rn + 1)
SELECT event_id AS sale_id, customer_id, before AS balance_before, accepted, balance AS balance_after
FROM fold WHERE kind = 1
