-- Newest validated sales of the last 30 × 24 hours, at most 5 000, with customer label.
WITH s AS (SELECT * FROM tickets WHERE status = 'VALIDEE' AND created_at >= TIMESTAMP '{as_of}' - INTERVAL 720 HOUR
           ORDER BY created_at DESC, sale_id DESC LIMIT 5000)
SELECT s.reference, strftime(s.created_at, '%Y-%m-%d %H:%M') AS date, s.cashier_id, coalesce(c.full_name, 'Comptoir') AS client,
       s.payment_type, s.subtotal, s.discount_rate, s.total
FROM s LEFT JOIN customers c USING (customer_id)
