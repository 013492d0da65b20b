-- Per-sale amount, discount, hour and relative gaps to the product and cashier means over the last 30 days.
WITH h AS (SELECT sale_id, branch_id, cashier_id, CAST(total AS DOUBLE) AS montant_total, discount_rate AS remise_taux,
                  CAST(hour(created_at) AS INTEGER) AS heure_vente FROM tickets
           WHERE status IN ('VALIDEE', 'EN_ATTENTE_APPROBATION') AND created_at >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY),
fl AS (SELECT sale_id, product_id FROM (
         SELECT sale_id, product_id, row_number() OVER (PARTITION BY sale_id ORDER BY line_no, line_id) AS r
         FROM ticket_lines WHERE sale_id IN (SELECT sale_id FROM h)) WHERE r = 1),
b AS (SELECT h.*, fl.product_id FROM h LEFT JOIN fl USING (sale_id)),
m AS (SELECT *, avg(montant_total) OVER (PARTITION BY product_id) AS pm,
             avg(montant_total) OVER (PARTITION BY cashier_id) AS cm FROM b)
SELECT sale_id, branch_id, cashier_id, product_id, montant_total, CAST(remise_taux AS INTEGER) AS remise_taux, heure_vente,
       CASE WHEN product_id IS NULL OR pm = 0 THEN 0.0 ELSE (montant_total - pm) / pm END AS ecart_vs_moyenne_produit,
       CASE WHEN cm = 0 THEN 0.0 ELSE (montant_total - cm) / cm END AS ecart_vs_moyenne_vendeur
FROM m
