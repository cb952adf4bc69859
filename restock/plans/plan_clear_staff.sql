-- Staff plans with amount or pieces nulled where any valid plan edit flags their matrix, branch and category.
WITH edits AS (
    SELECT msg_id,
           TRY_CAST(json_extract_string(j, '$.matrix_id') AS BIGINT) AS matrix_id,
           TRY_CAST(json_extract_string(j, '$.branch_id') AS BIGINT) AS branch_id,
           TRY_CAST(json_extract_string(j, '$.category_id') AS BIGINT) AS category_id,
           json_extract_string(j, '$.category_type') AS category_type,
           CAST(round(TRY_CAST(json_extract_string(j, '$.amount') AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) AS amount,
           TRY_CAST(json_extract_string(j, '$.pieces') AS INTEGER) AS pieces,
           TRY_CAST(json_extract_string(j, '$.clear_amount') AS INTEGER) = 1 AS clear_amount,
           TRY_CAST(json_extract_string(j, '$.clear_pieces') AS INTEGER) = 1 AS clear_pieces
    FROM (SELECT DISTINCT msg_id, kind, body, CASE WHEN json_valid(body) THEN body END AS j FROM inbox)
    WHERE kind = 'plan_edit' AND coalesce(json_type(j) = 'OBJECT', false)
),
valid AS (
    SELECT * FROM edits
    WHERE matrix_id IS NOT NULL AND branch_id IS NOT NULL AND category_id IS NOT NULL AND category_type IS NOT NULL
),
stored AS (
    SELECT matrix_id, p.branch_id, p.category_id, p.person_id, p.amount, p.pieces
    FROM (SELECT matrix_id, unnest(staff_plans) AS p FROM matrices)
),
flags AS (
    SELECT matrix_id, branch_id, category_id,
           bool_or(coalesce(clear_amount, false)) AS ca, bool_or(coalesce(clear_pieces, false)) AS cp
    FROM valid GROUP BY ALL
)
SELECT s.matrix_id, s.branch_id, s.category_id, s.person_id,
       CASE WHEN f.ca THEN NULL ELSE s.amount END AS amount,
       CASE WHEN f.cp THEN NULL ELSE s.pieces END AS pieces
FROM stored s
LEFT JOIN flags f ON f.matrix_id = s.matrix_id AND f.branch_id = s.branch_id AND f.category_id = s.category_id
