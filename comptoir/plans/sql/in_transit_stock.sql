-- Quantities in transit, lost from received transfers, and shrinkage per product and destination.
SELECT product_id, destination_branch_id,
       CAST(coalesce(sum(quantity_sent) FILTER (WHERE status = 'EN_TRANSIT'), 0) AS BIGINT) AS in_transit,
       CAST(coalesce(sum(quantity_sent) FILTER (WHERE status = 'RECU' AND quantity_received IS NULL), 0) AS BIGINT) AS lost,
       CAST(coalesce(sum(quantity_sent - quantity_received) FILTER (WHERE status = 'RECU' AND quantity_received IS NOT NULL), 0) AS BIGINT) AS shrinkage
FROM transfer_lines GROUP BY 1, 2
HAVING count(*) FILTER (WHERE status = 'EN_TRANSIT' OR (status = 'RECU' AND quantity_received IS NULL)) > 0
