-- Every customer (no search text given).
SELECT customer_id, full_name, phone, customer_type, credit_balance FROM customers
