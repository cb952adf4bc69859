-- Matrices and marketing actions in force for each branch on each day of the first quarter of 2024, at noon.
WITH days AS (
    SELECT CAST(d AS DATE) AS day, d + INTERVAL 12 HOUR AS noon
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS t(d)
),
matrix_links AS (
    SELECT DISTINCT m.matrix_id, m.is_exclusion, m.valid_from, m.valid_to, b.branch_id
    FROM (SELECT *, unnest(branch_links) AS l FROM matrices WHERE disabled IS NOT TRUE AND for_orders) m
    JOIN branches b ON b.branch_id = m.l.branch_id AND b.customer_id = m.customer_id
    WHERE m.l.disabled IS NOT TRUE
),
actions AS (
    SELECT DISTINCT b.branch_id, a.campaign_id, a.programme, a.starts_at, a.ends_at
    FROM (SELECT branch_id, opted_in, unnest(campaigns) AS c FROM branches) b
    JOIN campaigns a ON a.campaign_id = b.c.campaign_id
    WHERE b.c.disabled IS NOT TRUE AND a.disabled IS NOT TRUE AND list_contains(b.opted_in, a.action_type)
      AND ((a.programme = 'A' AND a.state = 0) OR (a.programme = 'B' AND a.action_type IN ('9', '10', '13', '15', '16')))
)
SELECT branch_id, day, CASE WHEN is_exclusion THEN 'exclusion' ELSE 'matrix' END AS kind, matrix_id AS id
FROM matrix_links JOIN days ON day >= valid_from AND (valid_to IS NULL OR day <= valid_to)
UNION ALL
SELECT branch_id, day, CASE programme WHEN 'A' THEN 'programme_a' ELSE 'programme_b' END, campaign_id
FROM actions JOIN days ON noon >= starts_at AND (ends_at IS NULL OR noon <= ends_at)
