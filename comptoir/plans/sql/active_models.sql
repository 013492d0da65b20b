-- Version in use per model type, with the predictions that it made.
WITH a AS (SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY trained_at DESC, model_id DESC) AS r
           FROM model_registry WHERE is_active)
SELECT m.model_type, a.model_id, a.version, a.algorithm, a.trained_at,
       (SELECT count(*) FROM a x WHERE x.model_type = m.model_type) AS active_versions,
       (SELECT count(*) FROM predictions p WHERE p.model_id = a.model_id) AS predictions
FROM (SELECT DISTINCT model_type FROM model_registry) m LEFT JOIN a ON a.model_type = m.model_type AND a.r = 1
