-- Enabled substitute-group members with their head product.
SELECT s.member_id, s.owner_id, s.drug_id, s.form_id,
       CASE WHEN p.member_id IS NOT NULL AND p.owner_id = s.owner_id AND p.disabled IS NOT TRUE
            THEN p.drug_id ELSE s.default_drug_id END AS head_drug_id,
       CASE WHEN p.member_id IS NOT NULL AND p.owner_id = s.owner_id AND p.disabled IS NOT TRUE
            THEN p.form_id ELSE s.default_form_id END AS head_form_id
FROM substitutes s
LEFT JOIN substitutes p ON p.member_id = s.parent_member_id
WHERE s.disabled IS NOT TRUE AND s.default_disabled IS NOT TRUE
