-- Recency (whole 24 h periods), frequency (lines) and monetary value per customer over 360 days.
WITH l AS (SELECT DISTINCT l.line_id, l.line_total, t.customer_id, t.created_at
           FROM ticket_lines l JOIN tickets t USING (sale_id)
           WHERE t.status = 'VALIDEE' AND t.customer_id IS NOT NULL
             AND t.created_at >= TIMESTAMP '{as_of}' - INTERVAL 360 DAY)
SELECT customer_id,
       CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(created_at))) / 86400000000) AS INTEGER) AS recency_days,
       CAST(count(*) AS BIGINT) AS frequency, CAST(sum(line_total) AS DECIMAL(22,2)) AS monetary,
       CAST(TIMESTAMP '{as_of}' - INTERVAL 360 DAY AS DATE) AS period_start, CAST(TIMESTAMP '{as_of}' AS DATE) AS period_end
FROM l GROUP BY customer_id
