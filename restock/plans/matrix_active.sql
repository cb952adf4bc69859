-- Each branch's enabled ordering matrices of its customer, valid on 2024-01-15.
SELECT DISTINCT b.branch_id, m.matrix_id, m.is_exclusion
FROM (SELECT m.*, unnest(m.branch_links) AS l FROM matrices m) m
JOIN branches b ON b.branch_id = m.l.branch_id AND b.customer_id = m.customer_id
WHERE m.disabled IS NOT TRUE AND m.for_orders IS TRUE AND m.l.disabled IS NOT TRUE
  AND m.valid_from <= DATE '2024-01-15' AND (m.valid_to IS NULL OR m.valid_to >= DATE '2024-01-15')
