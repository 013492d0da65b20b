-- Positions strictly below the product's minimum threshold.
SELECT s.product_id, s.branch_id, p.name, p.sku, b.name AS branch_name, s.quantity, p.min_stock_threshold,
       CAST(p.min_stock_threshold - s.quantity AS INTEGER) AS missing
FROM stock_levels s JOIN products p USING (product_id) LEFT JOIN branches b ON b.branch_id = s.branch_id
WHERE s.quantity < p.min_stock_threshold
