-- Use flags after the ordered use-flag edits (the last edit naming a row wins), and whether each changed.
WITH edits AS (
    SELECT msg_id,
           TRY_CAST(json_extract_string(j, '$.owner_id') AS BIGINT) AS owner_id,
           TRY_CAST(json_extract_string(j, '$.drug_id') AS BIGINT) AS drug_id,
           TRY_CAST(json_extract_string(j, '$.form_id') AS BIGINT) AS form_id,
           TRY_CAST(json_extract_string(j, '$.maker_id') AS BIGINT) AS maker_id,
           TRY_CAST(json_extract_string(j, '$.in_use') AS BIGINT) AS in_use
    FROM (SELECT DISTINCT msg_id, kind, body, CASE WHEN json_valid(body) THEN body END AS j FROM inbox)
    WHERE kind = 'maker_use' AND coalesce(json_type(j) = 'OBJECT', false)
),
valid AS (
    SELECT * FROM edits
    WHERE owner_id IS NOT NULL AND drug_id IS NOT NULL AND form_id IS NOT NULL AND in_use IN (0, 1)
),
last AS (
    SELECT p.owner_id, p.drug_id, p.form_id, p.maker_id, v.in_use = 1 AS new_use
    FROM maker_priorities p
    JOIN valid v ON v.owner_id = p.owner_id AND v.drug_id = p.drug_id AND v.form_id = p.form_id
                AND (v.maker_id IS NULL OR v.maker_id = p.maker_id)
    QUALIFY row_number() OVER (PARTITION BY p.owner_id, p.drug_id, p.form_id, p.maker_id ORDER BY v.msg_id DESC) = 1
)
SELECT p.owner_id, p.drug_id, p.form_id, p.maker_id,
       CASE WHEN l.new_use IS NOT NULL THEN l.new_use ELSE p.in_use END AS in_use,
       coalesce(CASE WHEN l.new_use IS NOT NULL THEN l.new_use ELSE p.in_use END, false) <> coalesce(p.in_use, false)
           AS changed
FROM maker_priorities p
LEFT JOIN last l ON l.owner_id = p.owner_id AND l.drug_id = p.drug_id AND l.form_id = p.form_id
                AND l.maker_id = p.maker_id
