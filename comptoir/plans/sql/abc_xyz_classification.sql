-- ABC class by cumulative revenue share, XYZ class by weekly-demand variation, dead stock for unsold active products.
WITH s AS (SELECT sale_id, created_at FROM tickets WHERE status = 'VALIDEE' AND created_at >= TIMESTAMP '{as_of}' - INTERVAL 180 DAY),
l AS (SELECT DISTINCT l.line_id, l.product_id, l.quantity, l.line_total, s.created_at
      FROM ticket_lines l JOIN s USING (sale_id) WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL),
rev AS (SELECT product_id, sum(line_total) AS rev FROM l GROUP BY 1),
cum AS (SELECT product_id, rev, sum(rev) OVER (ORDER BY rev DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               / sum(rev) OVER () AS share FROM rev),
wk AS (SELECT product_id, date_trunc('week', created_at) AS w, sum(quantity) AS q FROM l GROUP BY 1, 2),
cv AS (SELECT product_id, CASE WHEN avg(q) <> 0 THEN round_even(stddev_pop(q) / avg(q), 3) END AS cv FROM wk GROUP BY 1),
sold AS (SELECT c.product_id, CAST(c.rev AS DOUBLE) AS revenue,
                CASE WHEN c.share <= 0.80 THEN 'A' WHEN c.share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class, cv.cv, false AS dead_stock
         FROM cum c LEFT JOIN cv USING (product_id)),
unsold AS (SELECT product_id, 0.0 AS revenue, 'C' AS abc_class, CAST(NULL AS DOUBLE) AS cv, true AS dead_stock
           FROM products WHERE is_active AND product_id NOT IN (SELECT product_id FROM rev)),
a AS (SELECT * FROM sold UNION ALL SELECT * FROM unsold)
SELECT a.product_id, p.name, p.sku, a.revenue, a.abc_class, a.cv,
       CASE WHEN a.cv IS NULL THEN 'Z' WHEN a.cv < 0.5 THEN 'X' WHEN a.cv <= 1.0 THEN 'Y' ELSE 'Z' END AS xyz_class, a.dead_stock
FROM a LEFT JOIN products p USING (product_id)
