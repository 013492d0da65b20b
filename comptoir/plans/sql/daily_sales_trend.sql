-- Revenue, count, cost and margin for each of the last 30 days, zeros on days without sales.
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 29 DAY,
                                            CAST(TIMESTAMP '{as_of}' AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
sales AS (SELECT sale_id, total, CAST(created_at AS DATE) AS day FROM tickets
          WHERE status = 'VALIDEE' AND CAST(created_at AS DATE) IN (SELECT day FROM days)),
rev AS (SELECT day, sum(total) AS revenue, count(*) AS sales_count FROM sales GROUP BY day),
lines AS (SELECT DISTINCT l.line_id, l.sale_id, l.product_id, l.quantity FROM ticket_lines l JOIN sales s USING (sale_id)),
cost AS (SELECT s.day, sum(l.quantity * p.purchase_price) AS cost
         FROM lines l JOIN sales s USING (sale_id) JOIN products p USING (product_id) GROUP BY s.day)
SELECT d.day, CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue, CAST(coalesce(sales_count, 0) AS BIGINT) AS sales_count,
       CAST(coalesce(cost, 0) AS DECIMAL(22,2)) AS cost,
       CAST(coalesce(revenue, 0) - coalesce(cost, 0) AS DECIMAL(22,2)) AS margin
FROM days d LEFT JOIN rev USING (day) LEFT JOIN cost USING (day)
