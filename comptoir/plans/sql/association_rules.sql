-- Association rules over frequent itemsets of up to three product names (support >= 0.02, lift >= 1.2,
-- confidence >= 0.30), top 50 by lift; when none passes, the top co-occurring pairs.
WITH s AS (SELECT sale_id FROM tickets WHERE status = 'VALIDEE' AND created_at >= TIMESTAMP '{as_of}' - INTERVAL 180 DAY),
l AS (SELECT DISTINCT l.line_id, l.sale_id, p.name AS item FROM ticket_lines l JOIN s USING (sale_id) JOIN products p USING (product_id)),
bk AS (SELECT sale_id FROM l GROUP BY sale_id HAVING count(*) >= 2),
i AS (SELECT DISTINCT sale_id, item FROM l WHERE sale_id IN (SELECT sale_id FROM bk)),
n AS (SELECT count(DISTINCT sale_id) AS n FROM i),
c1 AS (SELECT item, count(*) AS cnt FROM i GROUP BY 1),
f1 AS (SELECT c1.* FROM c1, n WHERE cnt >= 0.02 * n.n - 1e-9),
fi AS (SELECT * FROM i WHERE item IN (SELECT item FROM f1)),
c2 AS (SELECT a.item AS i1, b.item AS i2, count(*) AS cnt FROM fi a JOIN fi b ON a.sale_id = b.sale_id AND a.item < b.item GROUP BY 1, 2),
f2 AS (SELECT c2.* FROM c2, n WHERE cnt >= 0.02 * n.n - 1e-9),
c3 AS (SELECT a.item AS i1, b.item AS i2, c.item AS i3, count(*) AS cnt FROM fi a JOIN fi b ON a.sale_id = b.sale_id AND a.item < b.item
       JOIN fi c ON c.sale_id = a.sale_id AND b.item < c.item GROUP BY 1, 2, 3),
f3 AS (SELECT c3.* FROM c3, n WHERE cnt >= 0.02 * n.n - 1e-9),
sets AS (SELECT [item] AS items, cnt FROM f1 UNION ALL SELECT [i1, i2], cnt FROM f2 UNION ALL SELECT [i1, i2, i3], cnt FROM f3),
splits AS (SELECT [i1] AS a, [i2] AS c, cnt FROM f2 UNION ALL SELECT [i2], [i1], cnt FROM f2
           UNION ALL SELECT [i1], [i2, i3], cnt FROM f3 UNION ALL SELECT [i2], [i1, i3], cnt FROM f3
           UNION ALL SELECT [i3], [i1, i2], cnt FROM f3 UNION ALL SELECT [i1, i2], [i3], cnt FROM f3
           UNION ALL SELECT [i1, i3], [i2], cnt FROM f3 UNION ALL SELECT [i2, i3], [i1], cnt FROM f3),
rules AS (SELECT sp.a AS antecedent, sp.c AS consequent, sp.cnt / n.n AS support, sp.cnt / sa.cnt AS confidence,
                 (sp.cnt / sa.cnt) / (sc.cnt / n.n) AS lift
          FROM splits sp JOIN sets sa ON sa.items = sp.a JOIN sets sc ON sc.items = sp.c CROSS JOIN n
          WHERE n.n >= 30),
kept AS (SELECT * FROM rules WHERE lift >= 1.2 AND confidence >= 0.30 ORDER BY lift DESC, antecedent, consequent LIMIT 50),
pairs AS (SELECT c2.i1 AS p1, c2.i2 AS p2, c2.cnt AS count FROM (SELECT a.item AS i1, b.item AS i2, count(*) AS cnt FROM i a
          JOIN i b ON a.sale_id = b.sale_id AND a.item < b.item GROUP BY 1, 2) c2 ORDER BY count DESC, p1, p2 LIMIT 20)
SELECT antecedent, consequent, round_even(support, 4) AS support, round_even(confidence, 4) AS confidence,
       round_even(lift, 3) AS lift, 'APRIORI' AS source FROM kept
UNION ALL
SELECT [p1], [p2], round_even(count / n.n, 4), round_even(greatest(count / x1.cnt, count / x2.cnt), 4),
       round_even((count / x1.cnt) / (x2.cnt / n.n), 3), 'COOCCURRENCE'
FROM pairs JOIN c1 x1 ON x1.item = p1 JOIN c1 x2 ON x2.item = p2 CROSS JOIN n
WHERE n.n >= 30 AND (SELECT count(*) FROM kept) = 0
