-- One maker weight per owner and SKU from in-use priorities; the group head's row wins over a member's own.
WITH prio AS (SELECT * FROM maker_priorities WHERE in_use IS TRUE),
heads AS (
    SELECT owner_id, drug_id, form_id, head_drug_id, head_form_id FROM (
        SELECT s.owner_id, s.drug_id, s.form_id,
               CASE WHEN p.member_id IS NOT NULL AND p.owner_id = s.owner_id AND p.disabled IS NOT TRUE
                    THEN p.drug_id ELSE s.default_drug_id END AS head_drug_id,
               CASE WHEN p.member_id IS NOT NULL AND p.owner_id = s.owner_id AND p.disabled IS NOT TRUE
                    THEN p.form_id ELSE s.default_form_id END AS head_form_id
        FROM substitutes s LEFT JOIN substitutes p ON p.member_id = s.parent_member_id
        WHERE s.disabled IS NOT TRUE AND s.default_disabled IS NOT TRUE
    ) QUALIFY row_number() OVER (PARTITION BY owner_id, drug_id, form_id ORDER BY head_drug_id, head_form_id) = 1
),
own AS (
    SELECT p.owner_id, k.sku_id, k.drug_id, k.form_id, p.priority, 1 AS src
    FROM prio p JOIN skus k ON k.drug_id = p.drug_id AND k.form_id = p.form_id AND k.maker_id = p.maker_id
),
inherited AS (
    SELECT h.owner_id, k.sku_id, k.drug_id, k.form_id, p.priority, 0 AS src
    FROM heads h
    JOIN skus k ON k.drug_id = h.drug_id AND k.form_id = h.form_id
    JOIN prio p ON p.owner_id = h.owner_id AND p.drug_id = h.head_drug_id AND p.form_id = h.head_form_id
               AND p.maker_id = k.maker_id
),
picked AS (
    SELECT * FROM (SELECT * FROM own UNION ALL SELECT * FROM inherited)
    QUALIFY row_number() OVER (PARTITION BY owner_id, sku_id ORDER BY src) = 1
),
head_max AS (SELECT owner_id, drug_id, form_id, max(priority) AS mx FROM prio GROUP BY ALL)
SELECT pk.owner_id, pk.sku_id,
       CAST(CASE WHEN pk.priority IS NULL OR pk.priority = 0 THEN coalesce(hm.mx, 0) + 1 ELSE pk.priority END AS INTEGER)
           AS weight
FROM picked pk
LEFT JOIN heads h ON h.owner_id = pk.owner_id AND h.drug_id = pk.drug_id AND h.form_id = pk.form_id
LEFT JOIN head_max hm ON hm.owner_id = pk.owner_id AND hm.drug_id = coalesce(h.head_drug_id, pk.drug_id)
                     AND hm.form_id = coalesce(h.head_form_id, pk.form_id)
