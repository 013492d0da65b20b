-- ENTREE_RECEPTION movements still missing from the ledger for validated reception lines.
WITH m AS (SELECT DISTINCT reference_id, product_id, branch_id, quantity FROM
             (SELECT DISTINCT movement_id, movement_type, reference_id, product_id, branch_id, quantity FROM stock_movements)
           WHERE movement_type = 'ENTREE_RECEPTION')
SELECT l.product_id, l.branch_id, 'ENTREE_RECEPTION' AS movement_type, l.quantity, 'RECEPTION' AS reference_type,
       CAST(l.reception_id AS VARCHAR) AS reference_id, l.received_at AS created_at
FROM reception_lines l LEFT JOIN m ON m.reference_id = CAST(l.reception_id AS VARCHAR) AND m.product_id = l.product_id
     AND m.branch_id = l.branch_id AND m.quantity = l.quantity
WHERE l.status = 'VALIDEE' AND m.reference_id IS NULL
