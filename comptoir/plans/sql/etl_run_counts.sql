-- Row counts of a feature-store run.
WITH raw AS (SELECT count(*) AS n FROM ticket_lines l JOIN tickets t USING (sale_id)
             WHERE t.status IN ('VALIDEE', 'EN_ATTENTE_APPROBATION')
               AND t.created_at >= TIMESTAMP '{as_of}' - INTERVAL 4320 HOUR AND t.created_at < TIMESTAMP '{as_of}'),
clean AS (SELECT count(*) AS n FROM (SELECT DISTINCT l.line_id FROM ticket_lines l JOIN tickets t USING (sale_id)
             WHERE t.status IN ('VALIDEE', 'EN_ATTENTE_APPROBATION')
               AND t.created_at >= TIMESTAMP '{as_of}' - INTERVAL 4320 HOUR AND t.created_at < TIMESTAMP '{as_of}'
               AND l.product_id IS NOT NULL AND t.branch_id IS NOT NULL AND l.quantity IS NOT NULL)),
cs AS (SELECT customer_id FROM tickets WHERE payment_type = 'CREDIT' AND status = 'VALIDEE' GROUP BY 1),
pop AS (SELECT cs.customer_id FROM cs JOIN customers USING (customer_id)),
pay AS (SELECT customer_id, count(*) AS k FROM customer_payments
        WHERE status <> 'CANCELLED' AND (status = 'PAID' OR due_date < CAST(TIMESTAMP '{as_of}' AS DATE)) GROUP BY 1),
cr AS (SELECT count(*) FILTER (WHERE coalesce(k, 0) >= 3) AS real, count(*) FILTER (WHERE coalesce(k, 0) < 3) AS sim
       FROM pop LEFT JOIN pay USING (customer_id))
SELECT CAST(raw.n AS BIGINT) AS raw_lines, CAST(clean.n AS BIGINT) AS clean_lines,
       CAST((SELECT count(*) FROM customers) AS BIGINT) AS customers, CAST((SELECT count(*) FROM customer_payments) AS BIGINT) AS payments,
       CAST(cr.real AS BIGINT) AS credit_real, CAST(cr.sim AS BIGINT) AS credit_simulated
FROM raw, clean, cr
