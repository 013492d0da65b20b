-- Segments from recency and a frequency-monetary score against their medians (360-day RFM).
WITH l AS (SELECT DISTINCT l.line_id, l.line_total, t.customer_id, t.created_at FROM ticket_lines l JOIN tickets t USING (sale_id)
           WHERE t.status = 'VALIDEE' AND t.customer_id IS NOT NULL AND t.created_at >= TIMESTAMP '{as_of}' - INTERVAL 360 DAY),
r AS (SELECT customer_id, CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(created_at))) / 86400000000) AS INTEGER) AS recency,
             count(*) AS frequency, CAST(sum(line_total) AS DOUBLE) AS monetary FROM l GROUP BY 1),
f AS (SELECT r.*, frequency + monetary / greatest(max(monetary) OVER (), 1) AS fm_score FROM r),
m AS (SELECT median(recency) AS mr, median(fm_score) AS mf FROM f)
SELECT customer_id, recency, CAST(frequency AS BIGINT) AS frequency, monetary, fm_score,
       CASE WHEN recency <= mr AND fm_score >= mf THEN 'CHAMPIONS' WHEN recency <= mr THEN 'REGULIERS'
            WHEN fm_score >= mf THEN 'A_RISQUE' ELSE 'OCCASIONNELS' END AS segment, 'RULE_BASED_QUANTILES' AS method
FROM f, m
