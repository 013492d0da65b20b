-- Pending instalments with customer name and sale reference.
SELECT p.payment_id, coalesce(c.full_name, '') AS client, coalesce(t.reference, '') AS vente, p.amount AS montant,
       p.due_date AS echeance, p.status AS statut
FROM customer_payments p LEFT JOIN customers c USING (customer_id) LEFT JOIN tickets t ON t.sale_id = p.sale_id
WHERE p.status = 'PENDING'
