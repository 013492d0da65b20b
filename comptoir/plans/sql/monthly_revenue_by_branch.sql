-- Revenue per month and active branch from the first of as_of's month to the end of as_of's day.
SELECT strftime(t.created_at, '%Y-%m') AS mois, t.branch_id, b.name AS branch_name,
       CAST(sum(t.total) AS DECIMAL(22,2)) AS ca
FROM tickets t JOIN branches b ON b.branch_id = t.branch_id AND b.is_active
WHERE t.status = 'VALIDEE'
  AND t.created_at >= CAST(date_trunc('month', CAST(TIMESTAMP '{as_of}' AS DATE)) AS TIMESTAMP)
  AND t.created_at < CAST(CAST(TIMESTAMP '{as_of}' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)
GROUP BY 1, 2, 3
