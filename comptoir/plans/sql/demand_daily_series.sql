-- Dense daily quantity per (active product, branch) between its first and last sale day (series of 3+ days).
WITH s AS (SELECT sale_id, branch_id, created_at FROM tickets WHERE status = 'VALIDEE' AND created_at >= TIMESTAMP '{as_of}' - INTERVAL 180 DAY),
l AS (SELECT DISTINCT l.line_id, l.product_id, l.quantity, s.branch_id, CAST(s.created_at AS DATE) AS day
      FROM ticket_lines l JOIN s USING (sale_id) WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL
        AND l.product_id IN (SELECT product_id FROM products WHERE is_active)),
d AS (SELECT product_id, branch_id, day, sum(quantity) AS q FROM l GROUP BY 1, 2, 3),
b AS (SELECT product_id, branch_id, min(day) AS first, max(day) AS last FROM d GROUP BY 1, 2 HAVING date_diff('day', min(day), max(day)) + 1 >= 3),
g AS (SELECT product_id, branch_id, first, CAST(date_diff('day', first, last) + 1 AS INTEGER) AS series_days,
             CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT g.product_id, g.branch_id, g.day, CAST(coalesce(d.q, 0) AS BIGINT) AS quantity,
       CAST(date_diff('day', g.first, g.day) AS INTEGER) AS day_index, g.series_days
FROM g LEFT JOIN d USING (product_id, branch_id, day)
