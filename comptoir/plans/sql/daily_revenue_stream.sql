-- Final state of the streaming dashboard: validated revenue, count and late rows per branch and day.
SELECT branch_id, CAST(created_at AS DATE) AS day, CAST(sum(total) AS DECIMAL(22,2)) AS revenue, CAST(count(*) AS BIGINT) AS sales_count,
       CAST(count(*) FILTER (WHERE updated_at > created_at + INTERVAL 24 HOUR) AS BIGINT) AS late_rows
FROM tickets WHERE status = 'VALIDEE' GROUP BY 1, 2
