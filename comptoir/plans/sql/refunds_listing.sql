-- Refunds awaiting approval and the 200 latest processed refunds.
WITH r AS (SELECT * FROM tickets WHERE refund_of_sale_id IS NOT NULL),
k AS (SELECT 'PENDING' AS kind, * FROM r WHERE status = 'EN_ATTENTE_APPROBATION'
      UNION ALL
      SELECT 'PROCESSED', * FROM (SELECT * FROM r WHERE status IN ('AVOIR_EMIS', 'ANNULEE')
                                  ORDER BY created_at DESC, sale_id DESC LIMIT 200))
SELECT k.kind, k.sale_id, k.reference, k.refund_of_sale_id, o.reference AS original_reference, k.status, k.total, k.created_at
FROM k LEFT JOIN tickets o ON o.sale_id = k.refund_of_sale_id
