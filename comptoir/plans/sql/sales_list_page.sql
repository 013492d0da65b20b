-- First page (20 rows) of all sales, newest first, with the number of matches.
WITH r AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, sale_id DESC) AS position, count(*) OVER () AS total_matches
           FROM tickets)
SELECT CAST(position AS BIGINT) AS position, sale_id, reference, branch_id, cashier_id, customer_id, status, total, created_at,
       CAST(total_matches AS BIGINT) AS total_matches
FROM r WHERE position <= 20
