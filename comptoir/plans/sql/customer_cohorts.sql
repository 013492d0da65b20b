-- Monthly retention matrix over the 12 cohort months before as_of's month (31-day months back).
WITH s AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM tickets
           WHERE status = 'VALIDEE' AND customer_id IS NOT NULL
             AND created_at >= CAST(CAST(date_trunc('month', CAST(TIMESTAMP '{as_of}' AS DATE)) AS DATE) - INTERVAL 372 DAY AS TIMESTAMP)),
c AS (SELECT customer_id, min(m) AS cohort_m FROM s GROUP BY 1),
sizes AS (SELECT cohort_m, count(*) AS size FROM c GROUP BY 1),
cnt AS (SELECT cohort_m, CAST(datediff('month', cohort_m, m) AS INTEGER) AS delta, count(*) AS n
        FROM s JOIN c USING (customer_id) GROUP BY 1, 2),
grid AS (SELECT cohort_m, size, CAST(d AS INTEGER) AS delta FROM sizes, range(0, 13) r(d))
SELECT strftime(g.cohort_m, '%Y-%m') AS cohort, g.delta, strftime(g.cohort_m + to_months(g.delta), '%Y-%m') AS month_label,
       CAST(g.size AS BIGINT) AS size, CAST(coalesce(n, 0) AS BIGINT) AS count,
       round_even(coalesce(n, 0) / g.size * 100, 1) AS rate
FROM grid g LEFT JOIN cnt USING (cohort_m, delta)
