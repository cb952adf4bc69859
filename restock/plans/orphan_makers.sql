-- Makers that leave a group when a member is disabled, with the group's head product.
WITH changes AS (
    SELECT msg_id,
           TRY_CAST(json_extract_string(j, '$.before.member_id') AS BIGINT) AS member_id,
           TRY_CAST(json_extract_string(j, '$.after.member_id') AS BIGINT) AS after_member_id,
           TRY_CAST(json_extract_string(j, '$.before.owner_id') AS BIGINT) AS owner_id,
           TRY_CAST(json_extract_string(j, '$.after.owner_id') AS BIGINT) AS after_owner_id,
           TRY_CAST(json_extract_string(j, '$.before.drug_id') AS BIGINT) AS drug_id,
           TRY_CAST(json_extract_string(j, '$.before.form_id') AS BIGINT) AS form_id,
           TRY_CAST(json_extract_string(j, '$.before.default_id') AS BIGINT) AS default_id,
           TRY_CAST(json_extract_string(j, '$.before.default_drug_id') AS BIGINT) AS head_drug_id,
           TRY_CAST(json_extract_string(j, '$.before.default_form_id') AS BIGINT) AS head_form_id,
           TRY_CAST(json_extract_string(j, '$.before.disabled') AS BOOLEAN) AS before_disabled,
           TRY_CAST(json_extract_string(j, '$.after.disabled') AS BOOLEAN) AS after_disabled
    FROM (SELECT DISTINCT msg_id, kind, body, CASE WHEN json_valid(body) THEN body END AS j FROM inbox)
    WHERE kind = 'substitute_update' AND coalesce(json_type(j) = 'OBJECT', false)
      AND json_type(j, '$.before') = 'OBJECT' AND json_type(j, '$.after') = 'OBJECT'
),
disabled AS (
    SELECT * FROM changes
    WHERE member_id = after_member_id AND owner_id = after_owner_id
      AND before_disabled IS NOT TRUE AND after_disabled IS TRUE
),
active AS (SELECT DISTINCT drug_id, form_id, maker_id FROM skus WHERE active IS TRUE),
leaving AS (
    SELECT d.msg_id, d.owner_id, d.head_drug_id, d.head_form_id, a.maker_id
    FROM disabled d JOIN active a ON a.drug_id = d.drug_id AND a.form_id = d.form_id
),
kept AS (
    SELECT DISTINCT d.msg_id, a.maker_id
    FROM disabled d
    JOIN substitutes s ON s.owner_id = d.owner_id AND s.default_id = d.default_id AND s.member_id <> d.member_id
                      AND s.disabled IS NOT TRUE
    JOIN active a ON a.drug_id = s.drug_id AND a.form_id = s.form_id
),
orphans AS (
    SELECT DISTINCT l.* FROM leaving l
    WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.msg_id = l.msg_id AND k.maker_id = l.maker_id)
)
SELECT msg_id, owner_id, head_drug_id, head_form_id, maker_id FROM orphans
