-- Stock conflicts of new valid offline sales: availability per (branch, product) is a running sum in arrival order.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY offline_uuid ORDER BY received_at, attempt, branch_id, cashier_id,
                                        customer_id NULLS FIRST, payment_type NULLS FIRST, discount_rate NULLS FIRST,
                                        created_at_local NULLS FIRST) AS k FROM offline_syncs),
n AS (SELECT * FROM r WHERE k = 1 AND offline_uuid NOT IN (SELECT offline_uuid FROM tickets WHERE offline_uuid IS NOT NULL)),
b AS (SELECT n.*, (n.discount_rate IS NOT NULL AND n.discount_rate NOT IN (0, 5, 10, 15, 20))
                  OR (n.payment_type IS NOT NULL AND n.payment_type NOT IN ('CASH', 'CREDIT'))
                  OR len(coalesce(n.lines, [])) = 0
                  OR len(list_filter(coalesce(n.lines, []), lambda x: coalesce(x.quantity < 1, true))) > 0 AS invalid,
             c.customer_id AS cid, c.customer_type
      FROM n LEFT JOIN customers c ON c.customer_id = n.customer_id),
b2 AS (SELECT *, customer_id IS NOT NULL AND cid IS NULL AS unknown_customer, coalesce(discount_rate, 0) AS rate,
              coalesce(payment_type, 'CASH') = 'CREDIT' AND cid IS NULL AS credit_no_customer FROM b),
l AS (SELECT b2.offline_uuid, b2.customer_type, u.line.product_id AS product_id, u.line.quantity AS quantity
      FROM b2, (SELECT unnest(b2.lines) AS line) u WHERE NOT b2.invalid),
lp AS (SELECT l.offline_uuid, coalesce(p.is_active, false) AS kept,
              l.quantity * CASE WHEN l.customer_type = 'TECHNICIEN' THEN p.technician_price ELSE p.simple_price END AS amount
       FROM l LEFT JOIN products p ON p.product_id = l.product_id),
a AS (SELECT offline_uuid, count(*) FILTER (WHERE kept) AS n_kept, sum(amount) FILTER (WHERE kept) AS sub,
             count(*) FILTER (WHERE NOT kept) AS n_dropped FROM lp GROUP BY 1),
j AS (SELECT b2.*, coalesce(a.n_kept, 0) AS n_kept, CAST(coalesce(a.sub, 0) AS DECIMAL(22,2)) AS sub, coalesce(a.n_dropped, 0) AS n_dropped
      FROM b2 LEFT JOIN a USING (offline_uuid)),
e AS (SELECT *, invalid OR n_kept = 0 AS error,
             CAST(round(sub * rate / 100, 2) AS DECIMAL(22,2)) AS disc FROM j),
norm AS (SELECT offline_uuid, branch_id, received_at, attempt, CASE WHEN error THEN 'ERREUR' ELSE 'VALIDEE' END AS status, cid AS customer_id,
       CASE WHEN credit_no_customer THEN 'CASH' ELSE coalesce(payment_type, 'CASH') END AS payment_type,
       CAST(rate AS INTEGER) AS discount_rate, coalesce(created_at_local, received_at) AS created_at,
       CASE WHEN NOT error THEN sub END AS subtotal, CASE WHEN NOT error THEN disc END AS discount_amount,
       CASE WHEN NOT error THEN CAST(sub - disc AS DECIMAL(22,2)) END AS total,
       CASE WHEN invalid THEN ['INVALID_PAYLOAD']
            ELSE list_concat(list_filter([CASE WHEN unknown_customer THEN 'UNKNOWN_CUSTOMER' END,
                                          CASE WHEN credit_no_customer THEN 'CREDIT_WITHOUT_CUSTOMER' END], lambda x: x IS NOT NULL),
                             list_transform(range(n_dropped), lambda x: 'PRODUCT_DROPPED')) END AS notes
FROM e)
,
kl AS (SELECT l2.offline_uuid, l2.product_id, sum(l2.quantity) AS needed FROM
         (SELECT b2.offline_uuid, u.line.product_id AS product_id, u.line.quantity AS quantity
          FROM b2, (SELECT unnest(b2.lines) AS line) u WHERE NOT b2.invalid) l2
       JOIN products p ON p.product_id = l2.product_id AND p.is_active GROUP BY 1, 2),
rows_ AS (SELECT n.offline_uuid, n.branch_id, n.received_at, n.attempt, kl.product_id, kl.needed
          FROM norm n JOIN kl USING (offline_uuid) WHERE n.status <> 'ERREUR'),
run AS (SELECT rows_.*, coalesce(sum(needed) OVER (PARTITION BY branch_id, product_id ORDER BY received_at, attempt, offline_uuid
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
        FROM rows_),
av AS (SELECT run.*, coalesce(s.quantity, 0) - before AS available FROM run
       LEFT JOIN stock_levels s ON s.branch_id = run.branch_id AND s.product_id = run.product_id),
confl AS (SELECT offline_uuid, branch_id, CASE WHEN bool_or(available < needed) THEN 'EN_CONFLIT' ELSE 'VALIDEE' END AS status,
                 CAST(min(available - needed) AS BIGINT) AS min_available FROM av GROUP BY 1, 2)
SELECT offline_uuid, branch_id, status, min_available FROM confl
