-- Validity of every distinct inbox message by the required fields of its kind.
WITH m AS (SELECT DISTINCT msg_id, kind, sent_at, body, CASE WHEN json_valid(body) THEN body END AS j FROM inbox),
p AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM m
),
n AS (
    SELECT *,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.order_id') AS BIGINT) END AS order_id,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.qty') AS BIGINT) END AS qty,
        CASE WHEN ok AND json_type(j, '$.lines') = 'ARRAY' THEN CAST(json_extract(j, '$.lines') AS JSON[]) END AS lines,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.matrix_id') AS BIGINT) END AS matrix_id,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.branch_id') AS BIGINT) END AS branch_id,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.category_id') AS BIGINT) END AS category_id,
        CASE WHEN ok THEN json_extract_string(j, '$.category_type') END AS category_type,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.owner_id') AS BIGINT) END AS owner_id,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.drug_id') AS BIGINT) END AS drug_id,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.form_id') AS BIGINT) END AS form_id,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.maker_id') AS BIGINT) END AS maker_id,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.in_use') AS BIGINT) END AS in_use,
        CASE WHEN ok THEN json_type(j, '$.before') END AS before_type,
        CASE WHEN ok THEN json_type(j, '$.after') END AS after_type,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.before.member_id') AS BIGINT) END AS before_member,
        CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.after.member_id') AS BIGINT) END AS after_member
    FROM p
)
SELECT msg_id, kind, sent_at,
    coalesce(ok AND CASE kind
        WHEN 'manual_order' THEN order_id IS NOT NULL AND qty >= 1 AND len(lines) > 0
            AND list_bool_and(list_transform(lines,
                lambda x: TRY_CAST(json_extract_string(x, '$.demand_id') AS BIGINT) IS NOT NULL))
        WHEN 'plan_edit' THEN matrix_id IS NOT NULL AND branch_id IS NOT NULL AND category_id IS NOT NULL
            AND category_type IS NOT NULL
        WHEN 'priority' THEN owner_id IS NOT NULL AND drug_id IS NOT NULL AND form_id IS NOT NULL AND maker_id IS NOT NULL
        WHEN 'maker_use' THEN owner_id IS NOT NULL AND drug_id IS NOT NULL AND form_id IS NOT NULL AND in_use IN (0, 1)
        WHEN 'substitute_update' THEN before_type = 'OBJECT' AND after_type = 'OBJECT'
            AND before_member IS NOT NULL AND before_member = after_member
        ELSE false END, false) AS valid
FROM n
