-- Sales of the last 30 days whose amount is more than three population standard deviations from the mean.
WITH h AS (SELECT sale_id, CAST(total AS DOUBLE) AS montant_total FROM tickets
           WHERE status IN ('VALIDEE', 'EN_ATTENTE_APPROBATION') AND created_at >= TIMESTAMP '{as_of}' - INTERVAL 30 DAY),
s AS (SELECT count(*) AS n, avg(montant_total) AS mu, CASE WHEN stddev_pop(montant_total) = 0 THEN 1.0 ELSE stddev_pop(montant_total) END AS sd FROM h),
z AS (SELECT sale_id, montant_total, (montant_total - mu) / sd AS z FROM h, s WHERE n >= 10)
SELECT sale_id, montant_total, z, -abs(z) AS score FROM z WHERE abs(z) > 3
