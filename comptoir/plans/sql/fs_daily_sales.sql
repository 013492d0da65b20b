-- Quantity and revenue per (day, product, branch) of the cleaned 180-day sale lines, with calendar attributes.
WITH f AS (SELECT DISTINCT l.line_id, l.product_id, l.quantity, l.line_total, t.branch_id, t.created_at
           FROM ticket_lines l JOIN tickets t USING (sale_id)
           WHERE t.status IN ('VALIDEE', 'EN_ATTENTE_APPROBATION')
             AND t.created_at >= TIMESTAMP '{as_of}' - INTERVAL 4320 HOUR AND t.created_at < TIMESTAMP '{as_of}'
             AND l.product_id IS NOT NULL AND l.quantity IS NOT NULL)
SELECT CAST(created_at AS DATE) AS sale_date, product_id, branch_id, CAST(sum(quantity) AS BIGINT) AS quantity_sold,
       CAST(sum(line_total) AS DECIMAL(22,2)) AS revenue, CAST(isodow(CAST(created_at AS DATE)) - 1 AS INTEGER) AS day_of_week,
       isodow(CAST(created_at AS DATE)) >= 6 AS is_weekend, CAST(month(CAST(created_at AS DATE)) AS INTEGER) AS month
FROM f GROUP BY 1, 2, 3, 6, 7, 8
