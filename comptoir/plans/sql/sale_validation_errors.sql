-- Business-rule error codes per sale (refunds excluded).
WITH l AS (SELECT DISTINCT l.line_id, l.sale_id, l.product_id, l.quantity, p.is_active, p.product_id IS NOT NULL AS known
           FROM ticket_lines l LEFT JOIN products p USING (product_id)),
a AS (SELECT sale_id, count(*) AS n, bool_or(product_id IS NULL OR NOT known) AS unknown,
             bool_or(coalesce(NOT is_active, false)) AS inactive, bool_or(coalesce(quantity <= 0, true)) AS bad FROM l GROUP BY 1)
SELECT t.sale_id,
       list_filter([CASE WHEN t.discount_rate NOT IN (0, 5, 10, 15, 20) THEN 'DISCOUNT_NOT_ALLOWED' END,
                    CASE WHEN t.discount_rate > 0 AND t.approved_by_id IS NULL THEN 'APPROVER_MISSING' END,
                    CASE WHEN t.payment_type = 'CREDIT' AND t.customer_id IS NULL THEN 'CUSTOMER_REQUIRED' END,
                    CASE WHEN a.n IS NULL THEN 'NO_LINES' END,
                    CASE WHEN coalesce(a.unknown, false) THEN 'UNKNOWN_PRODUCT' END,
                    CASE WHEN coalesce(a.inactive, false) THEN 'INACTIVE_PRODUCT' END,
                    CASE WHEN coalesce(a.bad, false) THEN 'BAD_QUANTITY' END], lambda x: x IS NOT NULL) AS errors,
       len(list_filter([CASE WHEN t.discount_rate NOT IN (0, 5, 10, 15, 20) THEN 1 END,
                        CASE WHEN t.discount_rate > 0 AND t.approved_by_id IS NULL THEN 1 END,
                        CASE WHEN t.payment_type = 'CREDIT' AND t.customer_id IS NULL THEN 1 END,
                        CASE WHEN a.n IS NULL THEN 1 END, CASE WHEN coalesce(a.unknown, false) THEN 1 END,
                        CASE WHEN coalesce(a.inactive, false) THEN 1 END, CASE WHEN coalesce(a.bad, false) THEN 1 END],
                       lambda x: x IS NOT NULL)) = 0 AS valid
FROM tickets t LEFT JOIN a USING (sale_id) WHERE t.refund_of_sale_id IS NULL
