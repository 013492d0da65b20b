-- Daily demand per category around each holiday and in the 28 days before its window.
WITH ev(event, event_date, b, a) AS (VALUES
  ('TABASKI', DATE '2023-06-28', 7, 3), ('TABASKI', DATE '2024-06-16', 7, 3), ('RAMADAN', DATE '2023-03-23', 3, 30),
  ('RAMADAN', DATE '2024-03-11', 3, 30), ('INDEPENDENCE', DATE '2023-08-05', 1, 1), ('INDEPENDENCE', DATE '2024-08-05', 1, 1),
  ('CHRISTMAS', DATE '2023-12-25', 5, 2), ('CHRISTMAS', DATE '2024-12-25', 5, 2)),
l AS (SELECT DISTINCT line_id, sale_id, product_id, quantity FROM ticket_lines WHERE quantity IS NOT NULL),
s AS (SELECT category, t.created_at::DATE AS day, quantity FROM l JOIN tickets t USING (sale_id) JOIN products p USING (product_id)
      WHERE t.status = 'VALIDEE'),
w AS (SELECT event, event_date, category, coalesce(sum(quantity) FILTER (WHERE day >= event_date - b), 0) / (a + b + 1) AS window_daily,
             coalesce(sum(quantity) FILTER (WHERE day < event_date - b), 0) / 28 AS usual_daily
      FROM s JOIN ev ON day BETWEEN event_date - b - 28 AND event_date + a GROUP BY event, event_date, category, a, b)
SELECT *, CASE WHEN usual_daily <> 0 THEN window_daily / usual_daily END AS uplift FROM w
