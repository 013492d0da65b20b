-- Exits at the source when sent, entries at the destination when received, with rule violations.
WITH v AS (SELECT *, list_filter([CASE WHEN source_branch_id = destination_branch_id THEN 'SAME_BRANCH' END,
                                  CASE WHEN status = 'RECU' AND quantity_received IS NULL THEN 'MISSING_RECEIVED' END,
                                  CASE WHEN quantity_received <> quantity_sent AND (variance_comment IS NULL OR trim(variance_comment) = '')
                                       THEN 'VARIANCE_WITHOUT_COMMENT' END], lambda x: x IS NOT NULL) AS violations
           FROM transfer_lines)
SELECT transfer_line_id, 'SORTIE_TRANSFERT' AS movement_type, product_id, source_branch_id AS branch_id,
       CAST(-quantity_sent AS INTEGER) AS quantity, sent_at AS "at", violations FROM v WHERE status IN ('EN_TRANSIT', 'RECU')
UNION ALL
SELECT transfer_line_id, 'ENTREE_TRANSFERT', product_id, destination_branch_id, CAST(quantity_received AS INTEGER), received_at, violations
FROM v WHERE status = 'RECU' AND quantity_received IS NOT NULL
