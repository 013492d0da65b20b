-- Sales total, count and average basket of as_of's day, and positions at or below their threshold.
WITH s AS (SELECT coalesce(sum(total), 0) AS t, count(*) AS n FROM tickets
           WHERE status = 'VALIDEE' AND created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP)),
lo AS (SELECT count(*) AS low FROM stock_levels s JOIN products p USING (product_id) WHERE s.quantity <= p.min_stock_threshold)
SELECT CAST(t AS DECIMAL(22,2)) AS sales_today_total, CAST(n AS BIGINT) AS sales_today_count,
       CASE WHEN n = 0 THEN 0.0 ELSE round_even(CAST(t AS DOUBLE) / n, 2) END AS average_basket,
       CAST(low AS BIGINT) AS low_stock_count
FROM s, lo
