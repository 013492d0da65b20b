-- Churn probability by exponential decay on recency, damped for frequent buyers (360-day RFM).
WITH l AS (SELECT DISTINCT l.line_id, t.customer_id, t.created_at FROM ticket_lines l JOIN tickets t USING (sale_id)
           WHERE t.status = 'VALIDEE' AND t.customer_id IS NOT NULL AND t.created_at >= TIMESTAMP '{as_of}' - INTERVAL 360 DAY),
r AS (SELECT customer_id, CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(created_at))) / 86400000000) AS INTEGER) AS recency,
             count(*) AS frequency FROM l GROUP BY 1),
k AS (SELECT median(recency) AS med, max(frequency) AS mf FROM r),
p AS (SELECT r.*, round_even(least(greatest(1 - exp(-(ln(2) / greatest(k.med, 1)) * recency), 0), 1), 4) AS p0, k.mf FROM r, k),
q AS (SELECT customer_id, recency, frequency,
             round_even(least(greatest(p0 * (1 - 0.25 * frequency / greatest(mf, 1)), 0), 1), 4) AS churn_probability FROM p)
SELECT customer_id, recency, CAST(frequency AS BIGINT) AS frequency, churn_probability,
       CASE WHEN churn_probability <= 0.30 THEN 'FAIBLE' WHEN churn_probability <= 0.60 THEN 'MODERE'
            WHEN churn_probability <= 0.80 THEN 'ELEVE' ELSE 'CRITIQUE' END AS churn_risk,
       CASE WHEN churn_probability <= 0.30 THEN 'Maintenir la relation standard'
            WHEN churn_probability <= 0.60 THEN 'Envoyer une offre de fidélité'
            WHEN churn_probability <= 0.80 THEN 'Relance personnalisée recommandée'
            ELSE 'Contact direct urgent — risque de perte définitive' END AS churn_action
FROM q
