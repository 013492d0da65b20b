-- Top 20 product-name pairs bought together in validated tickets with at least two lines (180 days).
WITH s AS (SELECT sale_id FROM tickets WHERE status = 'VALIDEE' AND created_at >= TIMESTAMP '{as_of}' - INTERVAL 180 DAY),
l AS (SELECT DISTINCT l.line_id, l.sale_id, p.name AS item FROM ticket_lines l JOIN s USING (sale_id) JOIN products p USING (product_id)),
b AS (SELECT sale_id FROM l GROUP BY sale_id HAVING count(*) >= 2),
i AS (SELECT DISTINCT sale_id, item FROM l WHERE sale_id IN (SELECT sale_id FROM b)),
n AS (SELECT count(DISTINCT sale_id) AS n FROM i),
c AS (SELECT item, count(*) AS cnt FROM i GROUP BY 1),
p AS (SELECT a.item AS p1, bb.item AS p2, count(*) AS count FROM i a JOIN i bb ON a.sale_id = bb.sale_id AND a.item < bb.item GROUP BY 1, 2),
t AS (SELECT * FROM p ORDER BY count DESC, p1, p2 LIMIT 20)
SELECT t.p1 AS antecedent, t.p2 AS consequent, CAST(t.count AS BIGINT) AS co_occurrences,
       round_even(t.count / n.n, 4) AS support, round_even(greatest(t.count / c1.cnt, t.count / c2.cnt), 4) AS confidence,
       round_even((t.count / c1.cnt) / (c2.cnt / n.n), 3) AS lift
FROM t JOIN c c1 ON c1.item = t.p1 JOIN c c2 ON c2.item = t.p2 CROSS JOIN n
