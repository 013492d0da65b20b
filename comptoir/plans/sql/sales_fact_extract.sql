-- Cleaned sale lines of validated sales and pending refunds over the 180 days before as_of.
SELECT DISTINCT l.line_id, l.sale_id, t.branch_id, t.cashier_id, t.customer_id, l.product_id, l.quantity,
       l.unit_price_applied, l.price_type, l.line_total, t.discount_rate, t.payment_type, t.created_at
FROM ticket_lines l JOIN tickets t USING (sale_id)
WHERE t.status IN ('VALIDEE', 'EN_ATTENTE_APPROBATION')
  AND t.created_at >= TIMESTAMP '{as_of}' - INTERVAL 4320 HOUR AND t.created_at < TIMESTAMP '{as_of}'
  AND l.product_id IS NOT NULL AND t.branch_id IS NOT NULL AND l.quantity IS NOT NULL
