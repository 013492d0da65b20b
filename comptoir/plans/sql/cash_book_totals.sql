-- Cash and credit receipts, validated reception expenses and balance from the first of the month to as_of's day.
WITH w AS (SELECT CAST(date_trunc('month', CAST(TIMESTAMP '{as_of}' AS DATE)) AS TIMESTAMP) AS lo,
                  CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND AS hi),
s AS (SELECT sum(total) FILTER (WHERE payment_type = 'CASH') AS cash,
             sum(total) FILTER (WHERE payment_type = 'CREDIT') AS credit, count(*) AS n
      FROM tickets, w WHERE status = 'VALIDEE' AND created_at >= lo AND created_at <= hi),
r AS (SELECT sum(unit_purchase_price * quantity) AS dep, count(DISTINCT reception_id) AS nr
      FROM reception_lines, w WHERE status = 'VALIDEE' AND received_at >= lo AND received_at <= hi)
SELECT CAST(coalesce(cash, 0) + coalesce(credit, 0) AS DECIMAL(22,2)) AS recettes_total,
       CAST(coalesce(cash, 0) AS DECIMAL(22,2)) AS recettes_cash, CAST(coalesce(credit, 0) AS DECIMAL(22,2)) AS recettes_credit,
       CAST(n AS BIGINT) AS nb_ventes, CAST(coalesce(dep, 0) AS DECIMAL(22,2)) AS depenses_total,
       CAST(nr AS BIGINT) AS nb_receptions,
       CAST(coalesce(cash, 0) + coalesce(credit, 0) - coalesce(dep, 0) AS DECIMAL(22,2)) AS balance
FROM s, r
