-- Validated reception lines as stock entries, with the depot check and whether the ledger holds them.
WITH m AS (SELECT DISTINCT reference_id, product_id, branch_id, quantity FROM
             (SELECT DISTINCT movement_id, movement_type, reference_id, product_id, branch_id, quantity FROM stock_movements)
           WHERE movement_type = 'ENTREE_RECEPTION')
SELECT l.reception_line_id, l.reception_id, l.product_id, l.branch_id, l.quantity, l.received_at,
       coalesce(b.is_depot, false) AS depot_ok, m.reference_id IS NOT NULL AS recorded
FROM reception_lines l LEFT JOIN branches b ON b.branch_id = l.branch_id
LEFT JOIN m ON m.reference_id = CAST(l.reception_id AS VARCHAR) AND m.product_id = l.product_id
           AND m.branch_id = l.branch_id AND m.quantity = l.quantity
WHERE l.status = 'VALIDEE'
