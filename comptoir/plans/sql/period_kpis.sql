-- Today's and this month's validated revenue, count, average basket and month margin rate.
WITH m AS (SELECT sale_id, total, created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) AS today FROM tickets
           WHERE status = 'VALIDEE' AND created_at >= CAST(date_trunc('month', CAST(TIMESTAMP '{as_of}' AS DATE)) AS TIMESTAMP)),
k AS (SELECT coalesce(sum(total) FILTER (WHERE today), 0) AS cj, count(*) FILTER (WHERE today) AS nj,
             coalesce(sum(total), 0) AS cm, count(*) AS nm FROM m),
l AS (SELECT DISTINCT l.line_id, l.product_id, l.quantity FROM ticket_lines l JOIN m USING (sale_id)),
c AS (SELECT coalesce(sum(l.quantity * p.purchase_price), 0) AS cost FROM l JOIN products p USING (product_id))
SELECT CAST(cj AS DECIMAL(22,2)) AS ca_jour, CAST(nj AS BIGINT) AS sales_count_jour,
       CASE WHEN nj = 0 THEN 0.0 ELSE round_even(CAST(cj AS DOUBLE) / nj, 2) END AS panier_moyen_jour,
       CAST(cm AS DECIMAL(22,2)) AS ca_mois, CAST(nm AS BIGINT) AS sales_count_mois,
       CASE WHEN cm = 0 THEN 0.0 ELSE round_even(CAST((cm - cost) * 100 / cm AS DOUBLE), 2) END AS marge_pct_mois
FROM k, c
