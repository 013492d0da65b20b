-- Count variance, variance percentage (half-up) and whether a justification is required and missing.
WITH v AS (SELECT count_line_id, stock_count_id, product_id, comment,
                  counted_quantity - theoretical_quantity AS variance,
                  CAST(round(CAST(abs(counted_quantity - theoretical_quantity) AS DECIMAL(20,0)) * 100
                       / CAST(CASE WHEN theoretical_quantity = 0 THEN 1 ELSE theoretical_quantity END AS DECIMAL(20,0)), 2) AS DOUBLE) AS variance_pct
           FROM stock_count_lines)
SELECT count_line_id, stock_count_id, product_id, CAST(variance AS INTEGER) AS variance, variance_pct,
       coalesce(variance_pct > 5, false) AS comment_required,
       coalesce(variance_pct > 5, false) AND (comment IS NULL OR trim(comment) = '') AS comment_missing
FROM v
