-- Stock of every (product, branch) before as_of as the signed sum of the de-duplicated ledger.
WITH m AS (SELECT DISTINCT movement_id, product_id, branch_id, quantity FROM stock_movements WHERE created_at < TIMESTAMP '{as_of}'),
a AS (SELECT product_id, branch_id, sum(quantity) AS q, count(*) AS n FROM m GROUP BY 1, 2)
SELECT p.product_id, b.branch_id, CAST(coalesce(q, 0) AS BIGINT) AS quantity, CAST(coalesce(n, 0) AS BIGINT) AS movement_count
FROM products p CROSS JOIN branches b LEFT JOIN a ON a.product_id = p.product_id AND a.branch_id = b.branch_id
