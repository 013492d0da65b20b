-- Credit-behaviour features per credit customer (real history when at least three resolved instalments).
WITH cs AS (SELECT customer_id, count(*) AS nb, avg(total) AS mean_total, sum(total) AS sum_total FROM tickets
            WHERE payment_type = 'CREDIT' AND status = 'VALIDEE' GROUP BY 1),
pop AS (SELECT cs.*, c.credit_balance, c.customer_type,
               greatest(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(c.created_at)) / 86400000000) / 30.0, 1 / 30.0) AS tenure
        FROM cs JOIN customers c USING (customer_id)),
pay AS (SELECT customer_id, count(*) AS n,
               avg(greatest(date_diff('day', due_date, coalesce(paid_date, CAST(TIMESTAMP '{as_of}' AS DATE))), 0)) AS md,
               avg(CASE WHEN date_diff('day', due_date, coalesce(paid_date, CAST(TIMESTAMP '{as_of}' AS DATE))) > 30 THEN 1.0 ELSE 0.0 END) AS ls
        FROM customer_payments WHERE status <> 'CANCELLED' AND (status = 'PAID' OR due_date < CAST(TIMESTAMP '{as_of}' AS DATE))
        GROUP BY 1),
j AS (SELECT pop.*, coalesce(pay.n, 0) >= 3 AS real, pay.md, pay.ls FROM pop LEFT JOIN pay USING (customer_id)),
f AS (SELECT *, CASE WHEN real THEN round_even(md, 1) ELSE 0.0 END AS delai,
             CASE WHEN real THEN round_even(ls, 4)
                  WHEN sum_total > 0 THEN round_even(least(CAST(credit_balance AS DOUBLE) / CAST(sum_total AS DOUBLE), 1.0), 4)
                  ELSE 0.0 END AS taux FROM j)
SELECT customer_id, CAST(nb AS BIGINT) AS nb_achats_credit_total, round_even(CAST(mean_total AS DOUBLE), 2) AS montant_moyen_achat,
       delai AS delai_moyen_remboursement_jours, taux AS taux_retard, round_even(tenure, 2) AS anciennete_client_mois,
       round_even(nb / tenure, 3) AS frequence_achat_mensuelle, credit_balance AS solde_du_actuel,
       customer_type = 'TECHNICIEN' AS is_technicien, taux < 0.20 AS bon_payeur,
       CASE WHEN real THEN 'REAL' ELSE 'SIMULATED' END AS data_source
FROM f
