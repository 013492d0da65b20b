-- Positions where the stored stock differs from the signed sum of the (de-duplicated) movement ledger.
WITH m AS (SELECT DISTINCT movement_id, product_id, branch_id, quantity FROM stock_movements),
l AS (SELECT product_id, branch_id, sum(quantity) AS ledger FROM m GROUP BY 1, 2),
s AS (SELECT product_id, branch_id, sum(quantity) AS stored FROM stock_levels GROUP BY 1, 2)
SELECT coalesce(s.product_id, l.product_id) AS product_id, coalesce(s.branch_id, l.branch_id) AS branch_id,
       CAST(coalesce(stored, 0) AS BIGINT) AS stored, CAST(coalesce(ledger, 0) AS BIGINT) AS ledger,
       CAST(coalesce(stored, 0) - coalesce(ledger, 0) AS BIGINT) AS difference,
       s.product_id IS NOT NULL AS in_stock_table, l.product_id IS NOT NULL AS in_ledger
FROM s FULL OUTER JOIN l ON s.product_id = l.product_id AND s.branch_id = l.branch_id
WHERE coalesce(stored, 0) <> coalesce(ledger, 0)
