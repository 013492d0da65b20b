-- Lifetime value = basket × monthly frequency × estimated lifetime; top 50 customers.
WITH a AS (SELECT t.customer_id, count(*) AS n, sum(t.total) AS ca, min(t.created_at) AS first, max(t.created_at) AS last
           FROM tickets t WHERE t.status = 'VALIDEE' AND t.customer_id IN (SELECT customer_id FROM customers)
           GROUP BY t.customer_id),
b AS (SELECT *, CASE WHEN first = last THEN 1
                     ELSE greatest(1, (year(last) - year(first)) * 12 + month(last) - month(first)) END AS months FROM a),
c AS (SELECT *, CAST(ca AS DOUBLE) / n AS basket, n / months AS freq,
             CASE WHEN n >= 4 THEN greatest(6, least(36, 2 * months)) ELSE greatest(3, least(36, 6 * n, 2 * months)) END AS life
      FROM b),
d AS (SELECT *, basket * freq * life AS clv FROM c WHERE basket * freq * life >= 0)
SELECT d.customer_id, cu.full_name, cu.customer_type, CAST(n AS BIGINT) AS nb_commandes,
       round_even(CAST(ca AS DOUBLE), 2) AS ca_total, round_even(basket, 2) AS panier_moyen,
       CAST(first AS DATE) AS premier_achat, CAST(last AS DATE) AS dernier_achat, CAST(months AS INTEGER) AS duree_mois,
       round_even(freq, 3) AS frequence_mensuelle, CAST(life AS INTEGER) AS duree_vie_estimee_mois,
       round_even(clv, 2) AS clv_estime, round_even(least(1.0, n / 5.0), 2) AS data_confidence
FROM d JOIN customers cu USING (customer_id)
ORDER BY clv DESC, customer_id LIMIT 50
