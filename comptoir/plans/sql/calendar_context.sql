-- Calendar flags of every day that tickets span.
WITH d AS (SELECT CAST(unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM tickets)
SELECT day, day(day) + 100 * month(day) BETWEEN 601 AND 710 AS tabaski_season, month(day) BETWEEN 6 AND 9 AS rainy_season,
       day(day) + 100 * month(day) BETWEEN 901 AND 920 AS back_to_school, day(day) >= 25 AS pay_week,
       CAST(CASE dayname(day) WHEN 'Saturday' THEN 35 WHEN 'Friday' THEN 20 ELSE 0 END AS DOUBLE) AS day_uplift
FROM d
