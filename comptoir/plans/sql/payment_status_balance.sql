-- Instalments that became PAID or stopped being so, replayed one by one on the customer's balance.
WITH RECURSIVE c AS (
  SELECT audit_id, created_at, TRY_CAST(entity_id AS BIGINT) AS payment_id,
         coalesce(metadata_json->>'$.old_status', '') = 'PAID' AS was, coalesce(metadata_json->>'$.new_status', '') = 'PAID' AS paid
  FROM audit_logs WHERE event_type = 'PAYMENT_STATUS_CHANGED'),
ev AS (SELECT c.*, p.customer_id, p.amount, coalesce(cu.credit_balance, 0) AS opening,
              row_number() OVER (PARTITION BY p.customer_id ORDER BY c.created_at, c.audit_id) AS rn
       FROM c JOIN customer_payments p USING (payment_id) LEFT JOIN customers cu ON cu.customer_id = p.customer_id WHERE was <> paid),
fold(audit_id, customer_id, rn, before, after) AS (
  SELECT audit_id, customer_id, rn, CAST(opening AS DECIMAL(22,2)),
         CAST(CASE WHEN paid THEN greatest(opening - amount, 0) ELSE opening + amount END AS DECIMAL(22,2)) FROM ev WHERE rn = 1
  UNION ALL
  SELECT e.audit_id, e.customer_id, e.rn, f.after,
         CAST(CASE WHEN e.paid THEN greatest(f.after - e.amount, 0) ELSE f.after + e.amount END AS DECIMAL(22,2))
  FROM fold f JOIN ev e ON e.customer_id = f.customer_id AND e.rn = f.rn + 1)
SELECT ev.audit_id, ev.customer_id, payment_id, created_at, CASE WHEN paid THEN 'TO_PAID' ELSE 'FROM_PAID' END AS kind, amount,
       before AS balance_before, after AS balance_after
FROM ev JOIN fold ON fold.audit_id = ev.audit_id
