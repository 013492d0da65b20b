-- Customers per RFM median segment, always the four segments.
WITH l AS (SELECT DISTINCT l.line_id, l.line_total, t.customer_id, t.created_at FROM ticket_lines l JOIN tickets t USING (sale_id)
           WHERE t.status = 'VALIDEE' AND t.customer_id IS NOT NULL AND t.created_at >= TIMESTAMP '{as_of}' - INTERVAL 360 DAY),
r AS (SELECT customer_id, floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(created_at))) / 86400000000) AS recency,
             count(*) AS frequency, CAST(sum(line_total) AS DOUBLE) AS monetary FROM l GROUP BY 1),
f AS (SELECT r.*, frequency + monetary / greatest(max(monetary) OVER (), 1) AS fm FROM r),
m AS (SELECT median(recency) AS mr, median(fm) AS mf FROM f),
g AS (SELECT CASE WHEN recency <= mr AND fm >= mf THEN 'CHAMPIONS' WHEN recency <= mr THEN 'REGULIERS'
                  WHEN fm >= mf THEN 'A_RISQUE' ELSE 'OCCASIONNELS' END AS segment, monetary FROM f, m),
d AS (SELECT * FROM (VALUES ('CHAMPIONS', 1), ('REGULIERS', 2), ('A_RISQUE', 3), ('OCCASIONNELS', 4)) v(segment, rank)),
c AS (SELECT segment, count(*) AS n, avg(monetary) AS am FROM g GROUP BY 1)
SELECT d.segment, CAST(d.rank AS INTEGER) AS rank, CAST(coalesce(c.n, 0) AS BIGINT) AS customers,
       CASE WHEN sum(coalesce(c.n, 0)) OVER () = 0 THEN 0.0 ELSE coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER () END AS share,
       c.am AS avg_monetary
FROM d LEFT JOIN c USING (segment)
