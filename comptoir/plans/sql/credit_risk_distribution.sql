-- Credit customers per rule-score risk level, always three rows, with share and mean score.
WITH s AS (SELECT * FROM (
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
) x),
lv AS (SELECT * FROM (VALUES ('ELEVE', 1), ('MOYEN', 2), ('FAIBLE', 3)) v(risk_level, rank)),
c AS (SELECT risk_level, count(*) AS n, avg(credit_score) AS m FROM s GROUP BY 1)
SELECT lv.risk_level, CAST(lv.rank AS INTEGER) AS rank, CAST(coalesce(c.n, 0) AS BIGINT) AS customers,
       CASE WHEN sum(coalesce(c.n, 0)) OVER () = 0 THEN 0.0 ELSE coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER () END AS share,
       round_even(c.m, 1) AS mean_score
FROM lv LEFT JOIN c USING (risk_level)
