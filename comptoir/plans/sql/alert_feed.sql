-- Unified alert feed: predicted stock-outs, atypical sales and high-risk credit customers.
SELECT 'RUPTURE_STOCK' AS type, product_id AS entity_id, branch_id,
       CASE WHEN stock_disponible <= 0 THEN 'CRITICAL' ELSE 'WARNING' END AS severity
FROM (
WITH s AS (SELECT sale_id, branch_id, created_at FROM tickets WHERE status = 'VALIDEE' AND created_at >= TIMESTAMP '{as_of}' - INTERVAL 180 DAY),
l AS (SELECT DISTINCT l.line_id, l.product_id, l.quantity, s.branch_id, CAST(s.created_at AS DATE) AS day
      FROM ticket_lines l JOIN s USING (sale_id) WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL
        AND l.product_id IN (SELECT product_id FROM products WHERE is_active)),
d AS (SELECT product_id, branch_id, day, sum(quantity) AS q FROM l GROUP BY 1, 2, 3),
b AS (SELECT product_id, branch_id, min(day) AS first, max(day) AS last FROM d GROUP BY 1, 2 HAVING date_diff('day', min(day), max(day)) + 1 >= 3),
g AS (SELECT product_id, branch_id, first, CAST(date_diff('day', first, last) + 1 AS INTEGER) AS series_days,
             CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
ser AS (SELECT g.product_id, g.branch_id, g.day, CAST(coalesce(d.q, 0) AS BIGINT) AS quantity,
       CAST(date_diff('day', g.first, g.day) AS INTEGER) AS day_index, g.series_days
FROM g LEFT JOIN d USING (product_id, branch_id, day)),
sx AS (SELECT product_id, branch_id, day, CAST(day_index AS DOUBLE) AS t, CAST(quantity AS DOUBLE) AS y,
             isodow(day) - 1 AS wd, series_days FROM ser),
wds AS (SELECT product_id, branch_id, wd, count(*) AS nd, sum(t) AS st, sum(y) AS sy, sum(t * t) AS stt, sum(t * y) AS sty
      FROM sx GROUP BY 1, 2, 3),
meta AS (SELECT product_id, branch_id, max(series_days) AS n, max(day) AS last, sum(y) / count(*) AS mean_q FROM sx GROUP BY 1, 2),
beta_sums AS (SELECT product_id, branch_id, sum(stt - st * st / nd) AS sxx, sum(sty - st * sy / nd) AS sxy FROM wds GROUP BY 1, 2),
fit AS (SELECT m.*, CASE WHEN coalesce(bs.sxx, 0) = 0 THEN 0.0 ELSE bs.sxy / bs.sxx END AS beta FROM meta m JOIN beta_sums bs USING (product_id, branch_id)),
fut AS (SELECT f.*, h, CAST(f.last + h * INTERVAL 1 DAY AS DATE) AS fday FROM fit f, range(1, 31) r(h)),
preds AS (SELECT fut.product_id, fut.branch_id, fut.n, fut.h,
             greatest(CASE WHEN fut.n >= 14 THEN w.sy / w.nd - fut.beta * w.st / w.nd + fut.beta * (fut.n - 1 + fut.h)
                           ELSE coalesce(w.sy / w.nd, fut.mean_q) END, 0) AS pred
      FROM fut LEFT JOIN wds w ON w.product_id = fut.product_id AND w.branch_id = fut.branch_id AND w.wd = isodow(fut.fday) - 1),
fc AS (SELECT product_id, branch_id, max(n) AS n, sum(pred) FILTER (WHERE h <= 7) AS f7, sum(pred) AS f30 FROM preds GROUP BY 1, 2)
SELECT fc.product_id, fc.branch_id, pr.sku, pr.name AS product_name, CAST(coalesce(s.quantity, 0) AS INTEGER) AS stock_disponible,
       pr.min_stock_threshold AS seuil_min, round_even(coalesce(s.quantity, 0) - f7, 2) AS stock_prevu_j7,
       coalesce(s.quantity, 0) < pr.min_stock_threshold OR coalesce(s.quantity, 0) - f7 < 0 AS alerte_rupture,
       round_even(greatest(f30 - coalesce(s.quantity, 0), 0) * 1.10, 2) AS quantite_recommandee
FROM fc LEFT JOIN stock_levels s ON s.product_id = fc.product_id AND s.branch_id = fc.branch_id
LEFT JOIN products pr ON pr.product_id = fc.product_id
) ra WHERE alerte_rupture
UNION ALL
SELECT 'ANOMALIE', sale_id, branch_id, 'WARNING' FROM (
WITH h AS (SELECT sale_id, branch_id, cashier_id, CAST(total AS DOUBLE) AS montant_total, discount_rate AS remise_taux,
                  CAST(hour(created_at) AS INTEGER) AS heure_vente FROM tickets
           WHERE status IN ('VALIDEE', 'EN_ATTENTE_APPROBATION') AND created_at >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY),
fl AS (SELECT sale_id, product_id FROM (
         SELECT sale_id, product_id, row_number() OVER (PARTITION BY sale_id ORDER BY line_no, line_id) AS r
         FROM ticket_lines WHERE sale_id IN (SELECT sale_id FROM h)) WHERE r = 1),
b AS (SELECT h.*, fl.product_id FROM h LEFT JOIN fl USING (sale_id)),
m AS (SELECT *, avg(montant_total) OVER (PARTITION BY product_id) AS pm,
             avg(montant_total) OVER (PARTITION BY cashier_id) AS cm FROM b),
ft AS (SELECT sale_id, branch_id, cashier_id, product_id, montant_total, CAST(remise_taux AS INTEGER) AS remise_taux, heure_vente,
       CASE WHEN product_id IS NULL OR pm = 0 THEN 0.0 ELSE (montant_total - pm) / pm END AS ecart_vs_moyenne_produit,
       CASE WHEN cm = 0 THEN 0.0 ELSE (montant_total - cm) / cm END AS ecart_vs_moyenne_vendeur
FROM m),
st AS (SELECT count(*) AS n, avg(montant_total) AS mu,
              CASE WHEN stddev_pop(montant_total) = 0 THEN 1.0 ELSE stddev_pop(montant_total) END AS sd FROM ft),
z AS (SELECT ft.*, -abs((montant_total - mu) / sd) AS score FROM ft, st WHERE n >= 10 AND abs((montant_total - mu) / sd) > 3),
rr AS (SELECT z.*, remise_taux AS r, heure_vente AS hh, ecart_vs_moyenne_produit AS p, ecart_vs_moyenne_vendeur AS v,
              list_filter([CASE WHEN remise_taux >= 20 THEN 'Remise maximale accordée (20 %) — approbation requise'
                                WHEN remise_taux >= 15 THEN 'Remise élevée (≥ 15 %)' END,
                           CASE WHEN remise_taux > 0 AND heure_vente < 8 THEN 'Remise accordée en dehors des heures de supervision (avant 8h)' END,
                           CASE WHEN ecart_vs_moyenne_produit > 3 THEN 'Montant ' || printf('%.1f', ecart_vs_moyenne_produit) || 'x supérieur à la moyenne du produit'
                                WHEN ecart_vs_moyenne_produit > 1 THEN 'Montant largement supérieur à la moyenne du produit' END,
                           CASE WHEN ecart_vs_moyenne_vendeur > 2 THEN 'Volume ' || printf('%.1f', ecart_vs_moyenne_vendeur) || 'x supérieur à la moyenne du vendeur — risque fraude'
                                WHEN ecart_vs_moyenne_vendeur > 1 THEN 'Montant supérieur à la moyenne du vendeur' END,
                           CASE WHEN heure_vente < 6 THEN 'Vente très tôt le matin (avant 6h) — horaire inhabituel'
                                WHEN heure_vente > 21 THEN 'Vente en soirée tardive (après 21h) — horaire inhabituel' END,
                           CASE WHEN remise_taux >= 10 AND ecart_vs_moyenne_vendeur > 1 THEN 'Combinaison remise élevée + volume vendeur anormal' END,
                           CASE WHEN montant_total > 0 AND ecart_vs_moyenne_produit > 2 AND remise_taux > 0 THEN 'Montant suspect avec remise sur produit à écart élevé' END],
                          lambda x: x IS NOT NULL) AS found FROM z)
SELECT rr.sale_id, t.reference, rr.branch_id, rr.cashier_id, rr.montant_total, rr.remise_taux, round_even(rr.score, 4) AS score,
       CASE WHEN len(found) > 0 THEN found ELSE ['Profil statistique atypique (score IsolationForest bas)'] END AS reasons
FROM rr LEFT JOIN tickets t ON t.sale_id = rr.sale_id
) ar
UNION ALL
SELECT 'CREDIT_RISK', customer_id, CAST(NULL AS BIGINT), 'WARNING' FROM (
WITH cs AS (SELECT customer_id, count(*) AS nb, sum(total) AS sum_total FROM tickets
            WHERE payment_type = 'CREDIT' AND status = 'VALIDEE' GROUP BY 1),
pop AS (SELECT cs.*, c.credit_balance,
               greatest(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(c.created_at)) / 86400000000) / 30.0, 1 / 30.0) AS tenure
        FROM cs JOIN customers c USING (customer_id)),
pay AS (SELECT customer_id, count(*) AS n,
               avg(greatest(date_diff('day', due_date, coalesce(paid_date, CAST(TIMESTAMP '{as_of}' AS DATE))), 0)) AS md,
               avg(CASE WHEN date_diff('day', due_date, coalesce(paid_date, CAST(TIMESTAMP '{as_of}' AS DATE))) > 30 THEN 1.0 ELSE 0.0 END) AS ls
        FROM customer_payments WHERE status <> 'CANCELLED' AND (status = 'PAID' OR due_date < CAST(TIMESTAMP '{as_of}' AS DATE))
        GROUP BY 1),
f AS (SELECT pop.customer_id, round_even(pop.nb / pop.tenure, 3) AS freq,
             CASE WHEN coalesce(pay.n, 0) >= 3 THEN round_even(pay.md, 1) ELSE 0.0 END AS delai,
             CASE WHEN coalesce(pay.n, 0) >= 3 THEN round_even(pay.ls, 4)
                  WHEN sum_total > 0 THEN round_even(least(CAST(credit_balance AS DOUBLE) / CAST(sum_total AS DOUBLE), 1.0), 4)
                  ELSE 0.0 END AS taux
      FROM pop LEFT JOIN pay USING (customer_id)),
s AS (SELECT customer_id, taux, round_even(least(greatest(70 * (1 - taux) + 20 * least(greatest(1 - delai / 90, 0), 1)
                                                      + 10 * least(greatest(freq, 0), 1), 0), 100), 1) AS credit_score FROM f)
SELECT customer_id, credit_score,
       CASE WHEN credit_score <= 40 THEN 'ELEVE' WHEN credit_score <= 70 THEN 'MOYEN' ELSE 'FAIBLE' END AS risk_level,
       taux < 0.20 AS bon_payeur
FROM s
) cr
WHERE risk_level = 'ELEVE'
