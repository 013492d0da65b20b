-- Every stock position with product, threshold, branch name and value at simple price.
SELECT s.product_id, s.branch_id, coalesce(p.name, '') AS produit, coalesce(p.sku, '') AS sku,
       coalesce(b.name, '') AS succursale, s.quantity AS quantite, coalesce(p.min_stock_threshold, 0) AS seuil_alerte,
       CAST(coalesce(p.simple_price * s.quantity, 0) AS DECIMAL(22,2)) AS valeur
FROM stock_levels s LEFT JOIN products p USING (product_id) LEFT JOIN branches b ON b.branch_id = s.branch_id
