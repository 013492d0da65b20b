-- Each refund checked against its original sale, as ordered error codes.
WITH r AS (SELECT sale_id, refund_of_sale_id, status, discount_rate, created_at,
                  count(*) FILTER (WHERE status <> 'ANNULEE') OVER (PARTITION BY refund_of_sale_id ORDER BY created_at, sale_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_live
           FROM tickets WHERE refund_of_sale_id IS NOT NULL),
l AS (SELECT DISTINCT line_id, sale_id, line_no, product_id, quantity, unit_price_applied FROM ticket_lines
      WHERE product_id IS NOT NULL AND quantity IS NOT NULL),
rl AS (SELECT r.sale_id, r.refund_of_sale_id, l.product_id, sum(l.quantity) AS rq, min(l.unit_price_applied) AS pmin,
              max(l.unit_price_applied) AS pmax FROM l JOIN r USING (sale_id) GROUP BY 1, 2, 3),
ol AS (SELECT sale_id AS refund_of_sale_id, product_id, sum(quantity) AS oq, arg_min(unit_price_applied, line_no * 1000000000000000 + line_id) AS op
       FROM l WHERE sale_id IN (SELECT refund_of_sale_id FROM r) GROUP BY 1, 2),
f AS (SELECT rl.sale_id, bool_or(ol.oq IS NULL) AS not_sold, bool_or(rl.rq > ol.oq) AS exceeds,
             bool_or(rl.pmin <> ol.op OR rl.pmax <> ol.op) AS price
      FROM rl LEFT JOIN ol USING (refund_of_sale_id, product_id) GROUP BY 1),
j AS (SELECT r.*, o.discount_rate AS orig_rate, o.sale_id IS NOT NULL AS orig_exists, f.not_sold, f.exceeds, f.price
      FROM r LEFT JOIN tickets o ON o.sale_id = r.refund_of_sale_id LEFT JOIN f ON f.sale_id = r.sale_id),
e AS (SELECT sale_id, refund_of_sale_id, status,
             CASE WHEN NOT orig_exists THEN ['ORIGINAL_MISSING'] ELSE
             list_filter([CASE WHEN status <> 'ANNULEE' AND coalesce(earlier_live, 0) > 0 THEN 'DUPLICATE_REFUND' END,
                          CASE WHEN coalesce(not_sold, false) THEN 'PRODUCT_NOT_SOLD' END,
                          CASE WHEN coalesce(exceeds, false) THEN 'QTY_EXCEEDS_SOLD' END,
                          CASE WHEN coalesce(price, false) THEN 'PRICE_MISMATCH' END,
                          CASE WHEN orig_exists AND discount_rate <> orig_rate THEN 'RATE_MISMATCH' END], lambda x: x IS NOT NULL) END AS errors
      FROM j)
SELECT sale_id, refund_of_sale_id, status, errors, len(errors) = 0 AS valid FROM e
