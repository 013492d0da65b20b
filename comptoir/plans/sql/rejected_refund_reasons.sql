-- Rejected refunds with the latest reason in the audit log.
WITH r AS (SELECT entity_id, created_at, audit_id, nullif(trim(metadata_json->>'$.reason'), '') AS reason FROM audit_logs
           WHERE event_type = 'REFUND_REJECTED')
SELECT sale_id, reference, refund_of_sale_id, total, created_at,
       (SELECT reason FROM r WHERE entity_id = CAST(sale_id AS VARCHAR) AND reason IS NOT NULL ORDER BY r.created_at DESC, audit_id DESC LIMIT 1) AS reason,
       (SELECT max(r.created_at) FROM r WHERE entity_id = CAST(sale_id AS VARCHAR)) AS rejected_at
FROM tickets WHERE refund_of_sale_id IS NOT NULL AND status = 'ANNULEE'
