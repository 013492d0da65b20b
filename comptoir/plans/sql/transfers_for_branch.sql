-- All transfers with their totals (no branch given: no direction).
SELECT transfer_id, first(source_branch_id) AS source_branch_id, first(destination_branch_id) AS destination_branch_id,
       first(status) AS status, CAST(NULL AS VARCHAR) AS direction,
       CAST(count(*) AS BIGINT) AS nb_lines, CAST(sum(quantity_sent) AS BIGINT) AS quantity_sent,
       CAST(sum(quantity_received) AS BIGINT) AS quantity_received, max(sent_at) AS sent_at
FROM transfer_lines GROUP BY transfer_id
