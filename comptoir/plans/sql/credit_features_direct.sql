-- Credit features as the scoring job computes them, with the global median delay as neutral value.
WITH cs AS (SELECT customer_id, count(*) AS nb, avg(total) AS mean_total, sum(total) AS sum_total FROM tickets
            WHERE payment_type = 'CREDIT' AND status = 'VALIDEE' GROUP BY 1),
pop AS (SELECT cs.*, c.credit_balance, c.customer_type,
               greatest(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(c.created_at)) / 86400000000) / 30.0, 1 / 30.0) AS tenure
        FROM cs JOIN customers c USING (customer_id)),
d AS (SELECT customer_id, greatest(date_diff('day', due_date, paid_date), 0) AS delay FROM customer_payments
      WHERE status = 'PAID' AND paid_date IS NOT NULL),
med AS (SELECT coalesce(round_even(median(delay), 1), 30.0) AS m FROM d),
p AS (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE status IN ('PAID', 'LATE')) AS closed,
             count(*) FILTER (WHERE status = 'LATE') AS late FROM customer_payments GROUP BY 1),
dm AS (SELECT customer_id, avg(delay) AS md FROM d GROUP BY 1),
f AS (SELECT pop.*, p.n IS NOT NULL AS has, coalesce(round_even(dm.md, 1), med.m) AS delai,
             CASE WHEN p.n IS NOT NULL THEN CASE WHEN p.closed = 0 THEN 0.0 ELSE round_even(p.late / p.closed, 4) END
                  WHEN sum_total > 0 THEN round_even(least(CAST(credit_balance AS DOUBLE) / CAST(sum_total AS DOUBLE), 1.0), 4)
                  ELSE 0.0 END AS taux
      FROM pop LEFT JOIN p USING (customer_id) LEFT JOIN dm USING (customer_id) CROSS JOIN med)
SELECT customer_id, CAST(nb AS BIGINT) AS nb_achats_credit_total, round_even(CAST(mean_total AS DOUBLE), 2) AS montant_moyen_achat,
       delai AS delai_moyen_remboursement_jours, taux AS taux_retard, round_even(tenure, 2) AS anciennete_client_mois,
       round_even(nb / tenure, 3) AS frequence_achat_mensuelle, credit_balance AS solde_du_actuel,
       customer_type = 'TECHNICIEN' AS is_technicien, taux < 0.20 AS bon_payeur,
       CASE WHEN has THEN 'REAL' ELSE 'SIMULATED' END AS data_source
FROM f
