-- Selected suppliers of each branch with the coefficient rounded to a whole number (1 when unset).
SELECT branch_id, supplier_id, min(CAST(round(coalesce(coefficient, 1), 0) AS DECIMAL(18,0))) AS weight
FROM (
    SELECT branch_id, s.supplier_id, s.coefficient, s.selected
    FROM (SELECT branch_id, unnest(supplier_links) AS s FROM branches)
)
WHERE selected IS TRUE
  AND supplier_id IN (SELECT party_id FROM parties WHERE kind = 'supplier')
GROUP BY branch_id, supplier_id
