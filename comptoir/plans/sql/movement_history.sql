-- First page (50 rows) of the de-duplicated movement ledger, newest first, with the number of matches.
WITH m AS (SELECT DISTINCT movement_id, product_id, branch_id, movement_type, quantity, reference_type, reference_id, created_at
           FROM stock_movements),
r AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, movement_id DESC) AS position, count(*) OVER () AS total_matches FROM m)
SELECT CAST(position AS BIGINT) AS position, movement_id, product_id, branch_id, movement_type, quantity, reference_type,
       reference_id, created_at, CAST(total_matches AS BIGINT) AS total_matches
FROM r WHERE position <= 50
