-- Newest version of each model type active, the three newest others kept.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY trained_at DESC, version DESC) AS pos FROM model_registry)
SELECT model_type, version, algorithm, metrics_json, trained_at, pos = 1 AS is_active FROM r WHERE pos <= 4
