-- Five best-selling products by quantity over the last 30 days (ties by product id).
WITH sales AS (SELECT sale_id FROM tickets WHERE status = 'VALIDEE'
               AND created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 29 DAY AS TIMESTAMP)),
lines AS (SELECT DISTINCT l.line_id, l.product_id, l.quantity, l.line_total FROM ticket_lines l JOIN sales USING (sale_id)
          WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL),
per AS (SELECT product_id, p.name, sum(quantity) AS quantity, sum(line_total) AS revenue
        FROM lines JOIN products p USING (product_id) GROUP BY product_id, p.name)
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, product_id) AS INTEGER) AS rank, product_id, name,
       CAST(quantity AS BIGINT) AS quantity, CAST(revenue AS DECIMAL(22,2)) AS revenue
FROM per ORDER BY quantity DESC, product_id LIMIT 5
