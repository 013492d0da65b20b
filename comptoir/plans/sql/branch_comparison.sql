-- KPIs per active branch from the first of as_of's month to the end of its day.
WITH s AS (SELECT * FROM tickets WHERE status = 'VALIDEE'
           AND created_at >= CAST(date_trunc('month', CAST(TIMESTAMP '{as_of}' AS DATE)) AS TIMESTAMP)
           AND created_at < CAST(CAST(TIMESTAMP '{as_of}' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)),
h AS (SELECT branch_id, sum(total) AS ca, count(*) AS n, count(DISTINCT customer_id) AS nc FROM s GROUP BY 1),
l AS (SELECT DISTINCT l.line_id, s.branch_id, l.product_id, l.quantity FROM ticket_lines l JOIN s USING (sale_id)),
c AS (SELECT l.branch_id, sum(l.quantity * p.purchase_price) AS cost FROM l JOIN products p USING (product_id) GROUP BY 1),
pq AS (SELECT l.branch_id, l.product_id, p.name, sum(l.quantity) AS q FROM l JOIN products p USING (product_id)
       WHERE l.quantity IS NOT NULL GROUP BY 1, 2, 3),
top AS (SELECT branch_id, name FROM (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY q DESC, product_id) AS r FROM pq) WHERE r = 1),
j AS (SELECT b.branch_id, b.name AS branch_name, b.is_depot, CAST(coalesce(ca, 0) AS DOUBLE) AS ca, coalesce(n, 0) AS n,
             CAST(coalesce(ca, 0) AS DOUBLE) - CAST(coalesce(cost, 0) AS DOUBLE) AS marge, coalesce(nc, 0) AS nc, top.name AS tp
      FROM branches b LEFT JOIN h USING (branch_id) LEFT JOIN c USING (branch_id) LEFT JOIN top USING (branch_id)
      WHERE b.is_active)
SELECT branch_id, branch_name, is_depot, round_even(ca, 2) AS ca, CAST(n AS BIGINT) AS nb_ventes,
       CASE WHEN n = 0 THEN 0.0 ELSE round_even(ca / n, 2) END AS panier_moyen, round_even(marge, 2) AS marge_brute,
       CASE WHEN ca = 0 THEN 0.0 ELSE round_even(marge * 100 / ca, 1) END AS marge_pct, CAST(nc AS BIGINT) AS nb_clients_actifs,
       coalesce(tp, '—') AS top_product
FROM j
