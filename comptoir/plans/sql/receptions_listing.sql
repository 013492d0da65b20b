-- Every supplier reception with line count, quantity and amount.
SELECT reception_id, first(supplier_id) AS supplier_id, first(branch_id) AS branch_id, first(status) AS status,
       max(received_at) AS received_at, CAST(count(*) AS BIGINT) AS nb_lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(quantity * unit_purchase_price) AS DECIMAL(22,2)) AS amount
FROM reception_lines GROUP BY reception_id
