-- Every owner's makers of every product with the stored use flag, priority and last change, and the maker count.
WITH makers AS (SELECT DISTINCT drug_id, form_id, maker_id FROM skus),
counts AS (SELECT drug_id, form_id, CAST(count(*) AS INTEGER) AS max_priority FROM makers GROUP BY ALL),
owners AS (SELECT DISTINCT party_id AS owner_id FROM parties WHERE kind = 'owner')
SELECT o.owner_id, m.drug_id, m.form_id, m.maker_id, p.in_use, p.priority, p.changed_at, p.changed_by, c.max_priority
FROM owners o CROSS JOIN makers m
JOIN counts c ON c.drug_id = m.drug_id AND c.form_id = m.form_id
LEFT JOIN maker_priorities p ON p.owner_id = o.owner_id AND p.drug_id = m.drug_id AND p.form_id = m.form_id
                            AND p.maker_id = m.maker_id
