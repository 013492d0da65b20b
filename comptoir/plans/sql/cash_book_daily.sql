-- Receipts, reception expenses and balance per day from the first of the month to as_of's day.
WITH w AS (SELECT CAST(date_trunc('month', CAST(TIMESTAMP '{as_of}' AS DATE)) AS TIMESTAMP) AS lo,
                  CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND AS hi),
r AS (SELECT CAST(created_at AS DATE) AS day, sum(total) AS recettes FROM tickets, w
      WHERE status = 'VALIDEE' AND created_at >= lo AND created_at <= hi GROUP BY 1),
rec AS (SELECT reception_id, max(received_at) AS received, sum(unit_purchase_price * quantity) AS m FROM reception_lines, w
        WHERE status = 'VALIDEE' AND received_at >= lo AND received_at <= hi GROUP BY 1),
d AS (SELECT CAST(received AS DATE) AS day, sum(m) AS depenses FROM rec GROUP BY 1)
SELECT coalesce(r.day, d.day) AS day, CAST(coalesce(recettes, 0) AS DECIMAL(22,2)) AS recettes,
       CAST(coalesce(depenses, 0) AS DECIMAL(22,2)) AS depenses,
       CAST(coalesce(recettes, 0) - coalesce(depenses, 0) AS DECIMAL(22,2)) AS balance_jour
FROM r FULL OUTER JOIN d ON r.day = d.day
