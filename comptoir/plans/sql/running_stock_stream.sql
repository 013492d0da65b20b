-- Final running stock per position from the de-duplicated movement stream, with the first time it went negative.
WITH m AS (SELECT DISTINCT movement_id, product_id, branch_id, quantity, created_at FROM stock_movements),
r AS (SELECT *, sum(quantity) OVER (PARTITION BY product_id, branch_id ORDER BY created_at, movement_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m)
SELECT product_id, branch_id, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(count(*) AS BIGINT) AS movements,
       bool_or(run < 0) AS went_negative, min(created_at) FILTER (WHERE run < 0) AS first_negative_at
FROM r GROUP BY 1, 2
