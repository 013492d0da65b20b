-- Each cashier's five best products of the month by revenue.
WITH s AS (SELECT sale_id, cashier_id FROM tickets WHERE status = 'VALIDEE'
           AND created_at >= CAST(date_trunc('month', CAST(TIMESTAMP '{as_of}' AS DATE)) AS TIMESTAMP)),
l AS (SELECT DISTINCT l.line_id, s.cashier_id, l.product_id, l.quantity, l.line_total
      FROM ticket_lines l JOIN s USING (sale_id) WHERE l.product_id IS NOT NULL),
p AS (SELECT cashier_id, product_id, sum(quantity) AS q, sum(line_total) AS ca FROM l GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY cashier_id ORDER BY ca DESC, product_id) AS rank FROM p)
SELECT cashier_id, CAST(rank AS INTEGER) AS rank, r.product_id, coalesce(pr.name, CAST(r.product_id AS VARCHAR)) AS name,
       CAST(coalesce(q, 0) AS BIGINT) AS qte_vendue, CAST(ca AS DECIMAL(22,2)) AS ca
FROM r LEFT JOIN products pr ON pr.product_id = r.product_id WHERE rank <= 5
