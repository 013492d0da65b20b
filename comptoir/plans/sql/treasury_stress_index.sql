-- Share of LATE instalments among those due in the last 90 days (cancelled ones excluded).
WITH p AS (SELECT count(*) AS n, count(*) FILTER (WHERE status = 'LATE') AS late FROM customer_payments
           WHERE due_date >= CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 90 DAY AND status IN ('PENDING', 'LATE', 'PAID')),
r AS (SELECT n, CASE WHEN n = 0 THEN 0.0 ELSE late / n END AS taux FROM p)
SELECT round_even(taux, 3) AS indice_stress_tresorerie, round_even(taux * 100, 1) AS taux_retard_pct,
       CAST(n AS BIGINT) AS paiements_analyses,
       CASE WHEN round_even(taux, 3) < 0.10 THEN 'LOW' WHEN round_even(taux, 3) < 0.25 THEN 'MEDIUM' ELSE 'HIGH' END AS niveau,
       CASE WHEN round_even(taux, 3) < 0.10 THEN 'Faible' WHEN round_even(taux, 3) < 0.25 THEN 'Modéré' ELSE 'Élevé' END AS label,
       CASE WHEN round_even(taux, 3) < 0.10 THEN 'Situation saine — continuer le suivi normal'
            WHEN round_even(taux, 3) < 0.25 THEN 'Surveillance accrue des échéances en cours'
            ELSE 'Relances prioritaires — risque de rupture de trésorerie' END AS recommandation
FROM r
