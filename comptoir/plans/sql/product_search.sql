-- Active products (no search text given).
SELECT product_id, sku, name, category, simple_price, is_active FROM products WHERE is_active
