-- Ticket amounts recomputed from their lines (decimal, discount half-up to the cent) and compared.
WITH l AS (SELECT DISTINCT line_id, sale_id, quantity, unit_price_applied, price_type, line_total FROM ticket_lines),
h AS (SELECT t.*, coalesce(c.customer_type, 'SIMPLE') AS expected_type FROM tickets t LEFT JOIN customers c USING (customer_id)),
s AS (SELECT h.sale_id, coalesce(sum(coalesce(l.quantity, 0) * l.unit_price_applied), 0) AS sub,
             count(l.line_id) FILTER (WHERE l.line_total <> coalesce(l.quantity, 0) * l.unit_price_applied
                                         OR l.price_type <> h.expected_type) AS bad
      FROM h LEFT JOIN l USING (sale_id) GROUP BY h.sale_id),
e AS (SELECT h.sale_id, h.subtotal, h.discount_amount, h.total, CAST(s.sub AS DECIMAL(22,2)) AS es,
             CAST((CAST(s.sub * 100 AS BIGINT) * h.discount_rate + 50) // 100 * 0.01 AS DECIMAL(22,2)) AS ed, s.bad
      FROM h JOIN s USING (sale_id))
SELECT sale_id, es AS expected_subtotal, ed AS expected_discount, CAST(es - ed AS DECIMAL(22,2)) AS expected_total,
       CAST(bad AS BIGINT) AS line_mismatches,
       coalesce(subtotal = es AND discount_amount = ed AND total = es - ed AND bad = 0, false) AS ok
FROM e
