-- Suppliers each active matrix allows; none ticked means any.
WITH active AS (
    SELECT DISTINCT b.branch_id, m.matrix_id, m.is_exclusion
    FROM (SELECT m.*, unnest(m.branch_links) AS l FROM matrices m) m
    JOIN branches b ON b.branch_id = m.l.branch_id AND b.customer_id = m.customer_id
    WHERE m.disabled IS NOT TRUE AND m.for_orders IS TRUE AND m.l.disabled IS NOT TRUE
      AND m.valid_from <= DATE '2024-01-15' AND (m.valid_to IS NULL OR m.valid_to >= DATE '2024-01-15')
),
ticked AS (
    SELECT DISTINCT matrix_id, s.supplier_id
    FROM (SELECT matrix_id, unnest(supplier_links) AS s FROM matrices) WHERE s.ticked IS TRUE
)
SELECT a.branch_id, a.matrix_id, t.supplier_id, false AS any_supplier
FROM active a JOIN ticked t ON t.matrix_id = a.matrix_id
UNION ALL
SELECT a.branch_id, a.matrix_id, CAST(NULL AS BIGINT), true
FROM active a WHERE NOT EXISTS (SELECT 1 FROM ticked t WHERE t.matrix_id = a.matrix_id)
