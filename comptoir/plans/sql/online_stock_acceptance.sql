-- Online sales replayed per branch in time order against opening stock (recursive fold over a stock map):
-- a sale short of any product is refused whole and takes no stock.
WITH RECURSIVE s AS (SELECT sale_id, branch_id, created_at FROM tickets
                     WHERE channel = 'ONLINE' AND refund_of_sale_id IS NULL AND status IN ('VALIDEE', 'AVOIR_EMIS')),
l AS (SELECT DISTINCT line_id, sale_id, product_id, quantity FROM ticket_lines WHERE product_id IS NOT NULL AND quantity IS NOT NULL),
nd AS (SELECT l.sale_id, l.product_id, CAST(sum(l.quantity) AS BIGINT) AS needed FROM l JOIN s USING (sale_id) GROUP BY 1, 2),
sn AS (SELECT s.sale_id, s.branch_id, s.created_at,
              coalesce(list(struct_pack(p := nd.product_id, q := nd.needed, o := CAST(coalesce(sl.quantity, 0) AS BIGINT)))
                       FILTER (WHERE nd.product_id IS NOT NULL), []) AS needs
       FROM s LEFT JOIN nd USING (sale_id) LEFT JOIN stock_levels sl ON sl.branch_id = s.branch_id AND sl.product_id = nd.product_id
       GROUP BY 1, 2, 3),
ev AS (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY created_at, sale_id) AS rn FROM sn),
fold(branch_id, rn, stock, sale_id, short) AS (
  SELECT DISTINCT branch_id, CAST(0 AS BIGINT), CAST(MAP {} AS MAP(BIGINT, BIGINT)), CAST(NULL AS BIGINT), CAST(NULL AS INTEGER) FROM ev
  UNION ALL
  SELECT e.branch_id, e.rn,
         CASE WHEN len(list_filter(e.needs, lambda x: x.q > coalesce(f.stock[x.p], x.o))) = 0
              THEN map_concat(f.stock, map_from_entries(list_transform(e.needs, lambda x: {'key': x.p, 'value': CAST(coalesce(f.stock[x.p], x.o) - x.q AS BIGINT)})))
              ELSE f.stock END,
         e.sale_id, CAST(len(list_filter(e.needs, lambda x: x.q > coalesce(f.stock[x.p], x.o))) AS INTEGER)
  FROM fold f JOIN ev e ON e.branch_id = f.branch_id AND e.rn = f.rn + 1)
SELECT sale_id, branch_id, short = 0 AS accepted, short AS shortfall_products FROM fold WHERE sale_id IS NOT NULL
