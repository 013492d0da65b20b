-- Debtors, outstanding total, customers over their limit and overall utilisation.
SELECT CAST(count(*) AS BIGINT) AS nb_debiteurs, CAST(coalesce(sum(credit_balance), 0) AS DECIMAL(22,2)) AS encours_total,
       CAST(count(*) FILTER (WHERE credit_limit > 0 AND credit_balance > credit_limit) AS BIGINT) AS nb_depassement,
       CASE WHEN coalesce(sum(credit_limit) FILTER (WHERE credit_limit > 0), 0) > 0
            THEN round_even(CAST(sum(credit_balance) AS DOUBLE) / CAST(sum(credit_limit) FILTER (WHERE credit_limit > 0) AS DOUBLE) * 100, 1)
       END AS utilisation_pct
FROM customers WHERE credit_balance > 0
