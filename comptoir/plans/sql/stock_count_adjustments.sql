-- Adjustments of validated counts: counted minus current stock, and session completeness.
WITH l AS (SELECT * FROM stock_count_lines WHERE status = 'VALIDE'),
c AS (SELECT stock_count_id, count(*) FILTER (WHERE counted_quantity IS NULL) = 0 AS complete FROM l GROUP BY 1)
SELECT l.count_line_id, l.stock_count_id, l.branch_id, l.product_id, CAST(coalesce(s.quantity, 0) AS INTEGER) AS current,
       CAST(l.counted_quantity - coalesce(s.quantity, 0) AS INTEGER) AS delta,
       l.counted_quantity - coalesce(s.quantity, 0) <> 0 AS adjust, c.complete
FROM l JOIN c USING (stock_count_id)
LEFT JOIN stock_levels s ON s.product_id = l.product_id AND s.branch_id = l.branch_id
WHERE l.counted_quantity IS NOT NULL
