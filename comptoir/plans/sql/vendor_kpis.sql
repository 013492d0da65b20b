-- Per cashier: revenue and count of the day and of the month, basket, 2 % commission, progress to 500 000.
WITH m AS (SELECT cashier_id, total, created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) AS today
           FROM tickets WHERE status = 'VALIDEE'
             AND created_at >= CAST(date_trunc('month', CAST(TIMESTAMP '{as_of}' AS DATE)) AS TIMESTAMP)),
a AS (SELECT cashier_id, coalesce(sum(total) FILTER (WHERE today), 0) AS ca_jour, count(*) FILTER (WHERE today) AS nb_jour,
             sum(total) AS ca_mois, count(*) AS nb_mois FROM m GROUP BY cashier_id)
SELECT cashier_id, round_even(CAST(ca_jour AS DOUBLE), 2) AS ca_jour, CAST(nb_jour AS BIGINT) AS nb_ventes_jour,
       CASE WHEN nb_jour = 0 THEN 0.0 ELSE round_even(CAST(ca_jour AS DOUBLE) / nb_jour, 2) END AS panier_moyen,
       round_even(CAST(ca_mois AS DOUBLE), 2) AS ca_mois, CAST(nb_mois AS BIGINT) AS nb_ventes_mois,
       round_even(CAST(ca_mois AS DOUBLE) * 0.02, 2) AS commission,
       round_even(CAST(ca_mois AS DOUBLE) / 500000 * 100, 2) AS progression_pct
FROM a
