-- Latest validated purchase price per product against the catalogue price.
WITH l AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, reception_line_id DESC) AS r
           FROM reception_lines WHERE status = 'VALIDEE' AND received_at IS NOT NULL)
SELECT l.product_id, l.unit_purchase_price AS last_price, l.received_at AS last_received_at, p.purchase_price AS catalogue_price,
       l.unit_purchase_price <> p.purchase_price AS changed
FROM l LEFT JOIN products p USING (product_id) WHERE r = 1
