-- Inventory sessions with line counts, counted lines and lines showing a variance.
SELECT stock_count_id, first(branch_id) AS branch_id, first(status) AS status, min(created_at) AS created_at,
       max(validated_at) AS validated_at, CAST(count(*) AS BIGINT) AS nb_lines,
       CAST(count(counted_quantity) AS BIGINT) AS nb_counted,
       CAST(count(*) FILTER (WHERE counted_quantity IS NOT NULL AND counted_quantity <> theoretical_quantity) AS BIGINT) AS nb_variance
FROM stock_count_lines GROUP BY stock_count_id
