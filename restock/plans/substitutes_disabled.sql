-- Substitute-group members whose change image turns them disabled, with the before image.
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
)
SELECT msg_id, member_id, owner_id, drug_id, form_id, default_id FROM disabled
