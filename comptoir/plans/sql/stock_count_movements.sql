-- Adjustments of validated counts, applied in order to each position.
WITH c AS (SELECT l.*, coalesce(lag(counted_quantity) OVER w, s.quantity, 0) AS stock_before
           FROM stock_count_lines l LEFT JOIN (SELECT DISTINCT product_id, branch_id, quantity FROM stock_levels) s USING (product_id, branch_id)
           WHERE status = 'VALIDE' AND counted_quantity IS NOT NULL
           WINDOW w AS (PARTITION BY product_id, branch_id ORDER BY validated_at NULLS FIRST, count_line_id))
SELECT count_line_id, (SELECT max(movement_id) FROM stock_movements) + 1 + count_line_id - (SELECT min(count_line_id) FROM stock_count_lines) AS movement_id,
       stock_count_id, product_id, branch_id, counted_quantity - stock_before AS quantity, stock_before, counted_quantity AS stock_after,
       validated_at AS created_at,
       row_number() OVER (PARTITION BY product_id, branch_id ORDER BY validated_at DESC NULLS LAST, count_line_id DESC) = 1 AS latest
FROM c WHERE counted_quantity <> stock_before
