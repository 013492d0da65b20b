-- Stock re-entries required by approved refunds against the ENTREE_RETOUR_VENTE movements recorded.
WITH a AS (SELECT sale_id, branch_id FROM tickets WHERE refund_of_sale_id IS NOT NULL AND status = 'AVOIR_EMIS'),
l AS (SELECT DISTINCT line_id, sale_id, product_id, quantity FROM ticket_lines WHERE product_id IS NOT NULL AND quantity IS NOT NULL),
n AS (SELECT l.sale_id, l.product_id, a.branch_id, sum(l.quantity) AS quantity FROM l JOIN a USING (sale_id) GROUP BY 1, 2, 3),
m AS (SELECT reference_id, product_id, branch_id, sum(quantity) AS rq FROM
        (SELECT DISTINCT movement_id, reference_id, product_id, branch_id, quantity FROM stock_movements
         WHERE movement_type = 'ENTREE_RETOUR_VENTE') GROUP BY 1, 2, 3)
SELECT n.sale_id, n.product_id, n.branch_id, CAST(n.quantity AS BIGINT) AS quantity,
       CAST(coalesce(m.rq, 0) AS BIGINT) AS recorded_quantity, coalesce(m.rq, 0) = n.quantity AS recorded
FROM n LEFT JOIN m ON m.reference_id = CAST(n.sale_id AS VARCHAR) AND m.product_id = n.product_id AND m.branch_id = n.branch_id
