-- Balances after approved CREDIT refunds of identified customers, never below zero.
WITH r AS (SELECT customer_id, sum(total) AS refunded FROM tickets
           WHERE refund_of_sale_id IS NOT NULL AND status = 'AVOIR_EMIS' AND payment_type = 'CREDIT' AND customer_id IS NOT NULL
           GROUP BY 1)
SELECT c.customer_id, c.credit_balance AS balance_before, r.refunded,
       CAST(greatest(c.credit_balance - r.refunded, 0) AS DECIMAL(12,2)) AS balance_after
FROM customers c JOIN r USING (customer_id)
