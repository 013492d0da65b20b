-- Customers active in the last 90 days without any payment record.
WITH a AS (SELECT DISTINCT customer_id FROM tickets WHERE status = 'VALIDEE' AND customer_id IS NOT NULL
           AND created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 90 DAY AS TIMESTAMP)),
c AS (SELECT count(*) AS actifs, count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customer_payments)) AS sans FROM a)
SELECT CAST(actifs AS BIGINT) AS clients_actifs_90j, CAST(sans AS BIGINT) AS clients_sans_historique_formel,
       CASE WHEN actifs = 0 THEN 0.0 ELSE round_even(sans / actifs, 3) END AS propension_credit_informel,
       CASE WHEN actifs = 0 THEN 0.0 ELSE round_even(round_even(sans / actifs, 3) * 100, 1) END AS pct
FROM c
