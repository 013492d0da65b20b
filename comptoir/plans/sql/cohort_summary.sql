-- Number of cohorts, customers covered, mean month-1 retention and furthest month with a return (12 months).
WITH s AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM tickets
           WHERE status = 'VALIDEE' AND customer_id IS NOT NULL
             AND created_at >= CAST(CAST(date_trunc('month', CAST(TIMESTAMP '{as_of}' AS DATE)) AS DATE) - INTERVAL 372 DAY AS TIMESTAMP)),
c AS (SELECT customer_id, min(m) AS cohort_m FROM s GROUP BY 1),
sizes AS (SELECT cohort_m, count(*) AS size FROM c GROUP BY 1),
cnt AS (SELECT cohort_m, datediff('month', cohort_m, m) AS delta, count(*) AS n FROM s JOIN c USING (customer_id) GROUP BY 1, 2),
m1 AS (SELECT z.cohort_m, round_even(coalesce(cnt.n, 0) / z.size * 100, 1) AS rate FROM sizes z
       LEFT JOIN cnt ON cnt.cohort_m = z.cohort_m AND cnt.delta = 1)
SELECT CAST((SELECT count(*) FROM sizes) AS BIGINT) AS cohorts, CAST(coalesce((SELECT sum(size) FROM sizes), 0) AS BIGINT) AS customers,
       coalesce(round_even((SELECT avg(rate) FROM m1), 1), 0.0) AS avg_retention_m1,
       CAST(coalesce((SELECT max(delta) FROM cnt WHERE n > 0 AND delta <= 12), 0) AS INTEGER) AS max_delta_seen
