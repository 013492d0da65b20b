-- Branch KPIs as percent of the best active branch, one row per (metric, branch), month to date.
WITH s AS (SELECT * FROM tickets WHERE status = 'VALIDEE'
           AND created_at >= CAST(date_trunc('month', CAST(TIMESTAMP '{as_of}' AS DATE)) AS TIMESTAMP)
           AND created_at < CAST(CAST(TIMESTAMP '{as_of}' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)),
h AS (SELECT branch_id, sum(total) AS ca, count(*) AS n, count(DISTINCT customer_id) AS nc FROM s GROUP BY 1),
l AS (SELECT DISTINCT l.line_id, s.branch_id, l.product_id, l.quantity FROM ticket_lines l JOIN s USING (sale_id)),
c AS (SELECT l.branch_id, sum(l.quantity * p.purchase_price) AS cost FROM l JOIN products p USING (product_id) GROUP BY 1),
k AS (SELECT b.branch_id, b.name AS branch_name, round_even(CAST(coalesce(ca, 0) AS DOUBLE), 2) AS ca, CAST(coalesce(n, 0) AS DOUBLE) AS nb,
             CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE round_even(CAST(ca AS DOUBLE) / n, 2) END AS panier,
             CASE WHEN coalesce(ca, 0) = 0 THEN 0.0 ELSE round_even((CAST(ca AS DOUBLE) - CAST(coalesce(cost, 0) AS DOUBLE)) * 100 / CAST(ca AS DOUBLE), 1) END AS marge,
             CAST(coalesce(nc, 0) AS DOUBLE) AS nc
      FROM branches b LEFT JOIN h USING (branch_id) LEFT JOIN c USING (branch_id) WHERE b.is_active),
u AS (SELECT 'CA' AS metric, branch_id, branch_name, ca AS v FROM k UNION ALL SELECT 'Nb ventes', branch_id, branch_name, nb FROM k
      UNION ALL SELECT 'Panier moyen', branch_id, branch_name, panier FROM k UNION ALL SELECT 'Marge %', branch_id, branch_name, marge FROM k
      UNION ALL SELECT 'Clients actifs', branch_id, branch_name, nc FROM k)
SELECT metric, branch_id, branch_name,
       round_even(v / CASE WHEN max(v) OVER (PARTITION BY metric) = 0 THEN 1 ELSE max(v) OVER (PARTITION BY metric) END * 100, 1) AS value
FROM u
