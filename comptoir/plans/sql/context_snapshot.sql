-- Calendar flags of as_of's day with the treasury stress index and the informal credit propensity.
WITH d AS (SELECT CAST(TIMESTAMP '{as_of}' AS DATE) AS day),
p AS (SELECT count(*) AS n, count(*) FILTER (WHERE status = 'LATE') AS late FROM customer_payments
      WHERE due_date >= CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 90 DAY AND status IN ('PENDING', 'LATE', 'PAID')),
a AS (SELECT DISTINCT customer_id FROM tickets WHERE status = 'VALIDEE' AND customer_id IS NOT NULL
      AND created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 90 DAY AS TIMESTAMP)),
i AS (SELECT count(*) AS actifs, count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customer_payments)) AS sans FROM a),
x AS (SELECT round_even(CASE WHEN n = 0 THEN 0.0 ELSE late / n END, 3) AS idx FROM p)
SELECT day, (month(day) = 6) OR (month(day) = 7 AND day(day) <= 10) AS tabaski_season, month(day) IN (6, 7, 8, 9) AS rainy_season,
       month(day) = 9 AND day(day) <= 20 AS back_to_school, day(day) >= 25 AS pay_week,
       CASE WHEN isodow(day) = 6 THEN 35.0 WHEN isodow(day) = 5 THEN 20.0 ELSE 0.0 END AS day_uplift,
       idx AS indice_stress_tresorerie, CASE WHEN idx < 0.10 THEN 'LOW' WHEN idx < 0.25 THEN 'MEDIUM' ELSE 'HIGH' END AS niveau,
       CASE WHEN actifs = 0 THEN 0.0 ELSE round_even(sans / actifs, 3) END AS propension_credit_informel
FROM d, x, i
