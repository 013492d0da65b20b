-- Products, dead stock and revenue per (ABC, XYZ) class pair over 180 days.
WITH s AS (SELECT sale_id, created_at FROM tickets WHERE status = 'VALIDEE' AND created_at >= TIMESTAMP '{as_of}' - INTERVAL 180 DAY),
l AS (SELECT DISTINCT l.line_id, l.product_id, l.quantity, l.line_total, s.created_at
      FROM ticket_lines l JOIN s USING (sale_id) WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL),
rev AS (SELECT product_id, sum(line_total) AS rev FROM l GROUP BY 1),
cum AS (SELECT product_id, rev, sum(rev) OVER (ORDER BY rev DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               / sum(rev) OVER () AS share FROM rev),
wk AS (SELECT product_id, date_trunc('week', created_at) AS w, sum(quantity) AS q FROM l GROUP BY 1, 2),
cv AS (SELECT product_id, CASE WHEN avg(q) <> 0 THEN round_even(stddev_pop(q) / avg(q), 3) END AS cv FROM wk GROUP BY 1),
a AS (SELECT CAST(c.rev AS DOUBLE) AS revenue, CASE WHEN c.share <= 0.80 THEN 'A' WHEN c.share <= 0.95 THEN 'B' ELSE 'C' END AS abc,
             cv.cv, false AS dead FROM cum c LEFT JOIN cv USING (product_id)
      UNION ALL
      SELECT 0.0, 'C', NULL, true FROM products WHERE is_active AND product_id NOT IN (SELECT product_id FROM rev)),
k AS (SELECT *, CASE WHEN cv IS NULL THEN 'Z' WHEN cv < 0.5 THEN 'X' WHEN cv <= 1.0 THEN 'Y' ELSE 'Z' END AS xyz FROM a),
g AS (SELECT abc AS abc_class, xyz AS xyz_class, count(*) AS products, count(*) FILTER (WHERE dead) AS dead_stock,
             sum(revenue) AS revenue FROM k GROUP BY 1, 2)
SELECT abc_class, xyz_class, CAST(products AS BIGINT) AS products, CAST(dead_stock AS BIGINT) AS dead_stock, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN 0.0 ELSE revenue / sum(revenue) OVER () END AS revenue_share
FROM g
