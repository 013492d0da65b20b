-- First delivery of an offline uuid not yet stored is NEW; replays and stored uuids are DEJA_SYNCHRONISE.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY offline_uuid ORDER BY received_at, attempt, branch_id, cashier_id,
                                        customer_id NULLS FIRST, payment_type NULLS FIRST, discount_rate NULLS FIRST,
                                        created_at_local NULLS FIRST) AS k,
                  min(received_at) OVER (PARTITION BY offline_uuid) AS first_received_at FROM offline_syncs)
SELECT offline_uuid, attempt, received_at,
       CASE WHEN k > 1 OR offline_uuid IN (SELECT offline_uuid FROM tickets WHERE offline_uuid IS NOT NULL)
            THEN 'DEJA_SYNCHRONISE' ELSE 'NEW' END AS status, first_received_at
FROM r
