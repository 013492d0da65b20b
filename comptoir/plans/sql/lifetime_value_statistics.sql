-- Lifetime values of all customers in one row; the upper middle value is the median.
WITH a AS (SELECT count(*) AS n, CAST(sum(total) AS DOUBLE) AS ca, min(created_at) AS f, max(created_at) AS l
           FROM tickets WHERE status = 'VALIDEE' AND customer_id IN (SELECT customer_id FROM customers) GROUP BY customer_id),
b AS (SELECT *, greatest(1, (year(l) - year(f)) * 12 + month(l) - month(f)) AS m FROM a),
c AS (SELECT round_even((ca / n) * (n / m) * CASE WHEN n >= 4 THEN greatest(6, least(36, 2 * m))
                                             ELSE greatest(3, least(36, 6 * n, 2 * m)) END, 2) AS clv FROM b),
r AS (SELECT clv, row_number() OVER (ORDER BY clv) - 1 AS k, count(*) OVER () AS n FROM c)
SELECT count(*) AS customers, coalesce(round_even(avg(clv), 2), 0) AS clv_moyen,
       coalesce(max(clv) FILTER (WHERE k = n // 2), 0) AS clv_median, coalesce(max(clv), 0) AS clv_max, coalesce(min(clv), 0) AS clv_min
FROM r
