-- Full pull (no watermark given) into the till of branch 1: every product, its stock there, the watermark.
SELECT p.product_id, p.name, p.simple_price, p.technician_price, p.is_active,
       CAST(coalesce(s.quantity, 0) AS INTEGER) AS stock, true AS changed, CAST(NULL AS TIMESTAMP) AS since_used,
       (SELECT max(updated_at) FROM products) AS watermark
FROM products p LEFT JOIN stock_levels s ON s.product_id = p.product_id AND s.branch_id = 1
