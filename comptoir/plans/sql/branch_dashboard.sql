-- Revenue (ticket grain), cost (line grain) and margin per branch over the last 30 days, plus a total row.
WITH sales AS (
  SELECT t.sale_id, t.branch_id, t.total FROM tickets t
  WHERE t.status = 'VALIDEE'
    AND t.created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 29 DAY AS TIMESTAMP)
    AND t.branch_id IN (SELECT branch_id FROM branches)),
rev AS (SELECT branch_id, count(*) AS sales_count, sum(total) AS revenue FROM sales GROUP BY branch_id),
lines AS (SELECT DISTINCT l.line_id, l.sale_id, l.product_id, l.quantity FROM ticket_lines l JOIN sales s USING (sale_id)),
cost AS (SELECT s.branch_id, sum(l.quantity * p.purchase_price) AS cost
         FROM lines l JOIN sales s USING (sale_id) JOIN products p USING (product_id) GROUP BY s.branch_id),
per AS (SELECT r.branch_id, b.name AS branch_name, r.sales_count, r.revenue, coalesce(c.cost, 0) AS cost
        FROM rev r JOIN branches b USING (branch_id) LEFT JOIN cost c USING (branch_id)),
rows_ AS (SELECT * FROM per
          UNION ALL SELECT NULL, 'CONSOLIDE', coalesce(sum(sales_count), 0), coalesce(sum(revenue), 0),
                           coalesce(sum(cost), 0) FROM per)
SELECT branch_id, branch_name, CAST(sales_count AS BIGINT) AS sales_count,
       CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(cost AS DECIMAL(22,2)) AS cost,
       CAST(revenue - cost AS DECIMAL(22,2)) AS margin,
       CASE WHEN revenue = 0 THEN 0.0 ELSE round_even(CAST((revenue - cost) * 100 / revenue AS DOUBLE), 2) END
         AS margin_rate_pct
FROM rows_
