-- Revenue per cashier for each of the 24 hours of as_of's day.
WITH s AS (SELECT cashier_id, CAST(hour(created_at) AS INTEGER) AS heure, total FROM tickets
           WHERE status = 'VALIDEE' AND CAST(created_at AS DATE) = CAST(TIMESTAMP '{as_of}' AS DATE)),
c AS (SELECT DISTINCT cashier_id FROM s),
g AS (SELECT cashier_id, CAST(h AS INTEGER) AS heure FROM c, range(0, 24) r(h)),
a AS (SELECT cashier_id, heure, sum(total) AS ca FROM s GROUP BY 1, 2)
SELECT g.cashier_id, g.heure, CAST(coalesce(a.ca, 0) AS DECIMAL(22,2)) AS ca FROM g LEFT JOIN a USING (cashier_id, heure)
