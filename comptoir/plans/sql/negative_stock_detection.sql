-- Movements after which a position's running stock (opening 0) is below zero.
WITH m AS (SELECT DISTINCT movement_id, product_id, branch_id, created_at, movement_type, quantity FROM stock_movements),
r AS (SELECT *, sum(quantity) OVER (PARTITION BY product_id, branch_id ORDER BY created_at, movement_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after FROM m)
SELECT movement_id, product_id, branch_id, created_at, movement_type, quantity,
       CAST(after - quantity AS BIGINT) AS before, CAST(after AS BIGINT) AS after
FROM r WHERE after < 0
