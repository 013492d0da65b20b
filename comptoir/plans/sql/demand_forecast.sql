-- 7- and 30-day demand per series: least-squares trend with weekday levels (14+ days) or weekday means.
WITH s AS (SELECT sale_id, branch_id, created_at FROM tickets WHERE status = 'VALIDEE' AND created_at >= TIMESTAMP '{as_of}' - INTERVAL 180 DAY),
l AS (SELECT DISTINCT l.line_id, l.product_id, l.quantity, s.branch_id, CAST(s.created_at AS DATE) AS day
      FROM ticket_lines l JOIN s USING (sale_id) WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL
        AND l.product_id IN (SELECT product_id FROM products WHERE is_active)),
d AS (SELECT product_id, branch_id, day, sum(quantity) AS q FROM l GROUP BY 1, 2, 3),
b AS (SELECT product_id, branch_id, min(day) AS first, max(day) AS last FROM d GROUP BY 1, 2 HAVING date_diff('day', min(day), max(day)) + 1 >= 3),
g AS (SELECT product_id, branch_id, first, CAST(date_diff('day', first, last) + 1 AS INTEGER) AS series_days,
             CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
ser AS (SELECT g.product_id, g.branch_id, g.day, CAST(coalesce(d.q, 0) AS BIGINT) AS quantity,
       CAST(date_diff('day', g.first, g.day) AS INTEGER) AS day_index, g.series_days
FROM g LEFT JOIN d USING (product_id, branch_id, day)),
sx AS (SELECT product_id, branch_id, day, CAST(day_index AS DOUBLE) AS t, CAST(quantity AS DOUBLE) AS y,
             isodow(day) - 1 AS wd, series_days FROM ser),
wds AS (SELECT product_id, branch_id, wd, count(*) AS nd, sum(t) AS st, sum(y) AS sy, sum(t * t) AS stt, sum(t * y) AS sty
      FROM sx GROUP BY 1, 2, 3),
meta AS (SELECT product_id, branch_id, max(series_days) AS n, max(day) AS last, sum(y) / count(*) AS mean_q FROM sx GROUP BY 1, 2),
beta_sums AS (SELECT product_id, branch_id, sum(stt - st * st / nd) AS sxx, sum(sty - st * sy / nd) AS sxy FROM wds GROUP BY 1, 2),
fit AS (SELECT m.*, CASE WHEN coalesce(bs.sxx, 0) = 0 THEN 0.0 ELSE bs.sxy / bs.sxx END AS beta FROM meta m JOIN beta_sums bs USING (product_id, branch_id)),
fut AS (SELECT f.*, h, CAST(f.last + h * INTERVAL 1 DAY AS DATE) AS fday FROM fit f, range(1, 31) r(h)),
preds AS (SELECT fut.product_id, fut.branch_id, fut.n, fut.h,
             greatest(CASE WHEN fut.n >= 14 THEN w.sy / w.nd - fut.beta * w.st / w.nd + fut.beta * (fut.n - 1 + fut.h)
                           ELSE coalesce(w.sy / w.nd, fut.mean_q) END, 0) AS pred
      FROM fut LEFT JOIN wds w ON w.product_id = fut.product_id AND w.branch_id = fut.branch_id AND w.wd = isodow(fut.fday) - 1),
fc AS (SELECT product_id, branch_id, max(n) AS n, sum(pred) FILTER (WHERE h <= 7) AS f7, sum(pred) AS f30 FROM preds GROUP BY 1, 2)
SELECT product_id, branch_id, round_even(f7, 2) AS forecast_7d, round_even(f30, 2) AS forecast_30d,
       CASE WHEN n >= 14 THEN 'SKLEARN_LINEAR_TREND' ELSE 'SEASONAL_NAIVE' END AS algorithm,
       CASE WHEN n >= 14 THEN 'MEDIUM' ELSE 'LOW' END AS data_confidence, CAST(n AS INTEGER) AS nb_jours_historique
FROM fc
