-- Chronological journal of receipts and reception expenses with a running balance.
WITH w AS (SELECT CAST(date_trunc('month', CAST(TIMESTAMP '{as_of}' AS DATE)) AS TIMESTAMP) AS lo,
                  CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND AS hi),
r AS (SELECT t.created_at AS ts, 'RECETTE' AS type, 0 AS o, t.reference,
             'Vente ' || t.payment_type || coalesce(' - ' || c.full_name, '') AS libelle, t.total AS montant, t.branch_id
      FROM tickets t CROSS JOIN w LEFT JOIN customers c ON c.customer_id = t.customer_id
      WHERE t.status = 'VALIDEE' AND t.created_at >= lo AND t.created_at <= hi),
e AS (SELECT max(received_at) AS ts, 'DEPENSE' AS type, 1 AS o, CAST(reception_id AS VARCHAR) AS reference,
             'Reception fournisseur' AS libelle, sum(unit_purchase_price * quantity) AS montant, first(branch_id) AS branch_id
      FROM reception_lines, w WHERE status = 'VALIDEE' AND received_at >= lo AND received_at <= hi GROUP BY reception_id),
j AS (SELECT * FROM r UNION ALL SELECT * FROM e)
SELECT CAST(row_number() OVER (ORDER BY ts, o, reference) AS BIGINT) AS seq, ts AS "at", type, reference, libelle,
       CAST(montant AS DECIMAL(22,2)) AS montant, coalesce(b.name, '') AS branch,
       CAST(sum(CASE WHEN type = 'RECETTE' THEN montant ELSE -montant END)
            OVER (ORDER BY ts, o, reference ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS solde_cumul
FROM j LEFT JOIN branches b ON b.branch_id = j.branch_id
