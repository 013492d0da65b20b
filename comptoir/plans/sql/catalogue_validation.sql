-- Broken business rules of every product.
WITH e AS (SELECT product_id, list_filter([
    CASE WHEN (SELECT count(*) FROM products q WHERE q.sku = p.sku) > 1 THEN 'SKU_REPEATED' END,
    CASE WHEN (SELECT count(*) FROM products q WHERE q.barcode = p.barcode) > 1 THEN 'BARCODE_REPEATED' END,
    CASE WHEN purchase_price <= 0 THEN 'PURCHASE_NOT_POSITIVE' END,
    CASE WHEN simple_price < purchase_price THEN 'SIMPLE_BELOW_PURCHASE' END,
    CASE WHEN technician_price > simple_price THEN 'TECHNICIAN_ABOVE_SIMPLE' END], lambda x: x IS NOT NULL) AS errors FROM products p)
SELECT product_id, errors, len(errors) = 0 AS valid FROM e
