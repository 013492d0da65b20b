-- Customers with an outstanding balance.
SELECT customer_id, full_name, phone, customer_type, credit_balance, credit_limit FROM customers WHERE credit_balance > 0
