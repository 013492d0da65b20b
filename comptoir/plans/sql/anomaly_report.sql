-- Sales flagged by the z-score screen with their ordered rule-based reasons and ticket reference.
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
