-- Credit history per customer with an outstanding balance or a payment: status, counts, amount paid, ten latest instalments.
WITH p AS (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE status = 'PAID') AS paid,
                  sum(amount) FILTER (WHERE status = 'PAID') AS paid_amount,
                  list(struct_pack(payment_id := payment_id, amount := amount, due_date := due_date, paid_date := paid_date,
                                   status := status) ORDER BY due_date DESC, payment_id DESC)[1:10] AS payments
           FROM customer_payments GROUP BY 1)
SELECT c.customer_id, c.full_name, c.credit_balance, c.credit_limit,
       CASE WHEN c.credit_balance = 0 AND coalesce(p.paid, 0) > 0 THEN 'SOLDE' WHEN c.credit_balance > 0 THEN 'EN_COURS'
            ELSE 'NON_COMMENCE' END AS credit_status,
       CAST(coalesce(p.n, 0) AS BIGINT) AS total_payments, CAST(coalesce(p.paid, 0) AS BIGINT) AS paid_payments,
       CAST(coalesce(p.paid_amount, 0) AS DECIMAL(22,2)) AS total_paid_amount, coalesce(p.payments, []) AS payments
FROM customers c LEFT JOIN p USING (customer_id)
WHERE c.credit_balance > 0 OR p.n IS NOT NULL
