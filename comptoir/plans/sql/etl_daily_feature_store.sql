-- Quality report of the nightly run (the six checks; the feature tables are written only when all pass).
WITH f AS (SELECT DISTINCT l.line_id, l.product_id, t.branch_id, l.quantity, l.unit_price_applied, l.price_type
           FROM ticket_lines l JOIN tickets t USING (sale_id)
           WHERE t.status IN ('VALIDEE', 'EN_ATTENTE_APPROBATION')
             AND t.created_at >= TIMESTAMP '{as_of}' - INTERVAL 4320 HOUR AND t.created_at < TIMESTAMP '{as_of}'
             AND l.product_id IS NOT NULL AND t.branch_id IS NOT NULL AND l.quantity IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE product_id IS NULL) AS a, count(*) FILTER (WHERE branch_id IS NULL) AS b,
             count(*) FILTER (WHERE quantity IS NULL) AS q,
             count(*) FILTER (WHERE NOT coalesce(quantity BETWEEN 0 AND 10000, false)) AS r,
             count(*) FILTER (WHERE NOT coalesce(unit_price_applied BETWEEN 0 AND 1000000, false)) AS p,
             count(*) FILTER (WHERE NOT coalesce(price_type IN ('SIMPLE', 'TECHNICIEN'), false)) AS s FROM f),
l AS (SELECT 'not_null_product_id' AS "check", a AS failed FROM c UNION ALL SELECT 'not_null_branch_id', b FROM c
      UNION ALL SELECT 'not_null_quantity', q FROM c UNION ALL SELECT 'quantity_between_0_10000', r FROM c
      UNION ALL SELECT 'unit_price_applied_between_0_1000000', p FROM c
      UNION ALL SELECT 'price_type_in_set_SIMPLE_TECHNICIEN', s FROM c)
SELECT "check", CAST(failed AS BIGINT) AS failed, failed = 0 AS passed FROM l
