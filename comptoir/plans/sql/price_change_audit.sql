-- Stored prices that differ from the one stored before for the same product and field.
WITH h AS (SELECT *, lag(value) OVER (PARTITION BY product_id, field ORDER BY valid_from, price_id) AS old_value
           FROM product_price_history)
SELECT price_id, product_id, field, old_value, value AS new_value, valid_from AS changed_at FROM h WHERE old_value <> value
