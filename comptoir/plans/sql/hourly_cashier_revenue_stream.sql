-- Final state of the tumbling one-hour revenue per cashier.
SELECT cashier_id, date_trunc('hour', created_at) AS window_start, date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(total) AS DECIMAL(22,2)) AS revenue, CAST(count(*) AS BIGINT) AS sales_count
FROM tickets WHERE status = 'VALIDEE' GROUP BY 1, 2, 3
