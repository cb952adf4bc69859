-- Programme A SKUs per branch from enrolled, opted-in, running actions, with the largest target.
WITH actions AS (
    SELECT * FROM campaigns
    WHERE programme = 'A' AND disabled IS NOT TRUE AND state = 0
      AND starts_at <= TIMESTAMP '2024-01-15 12:00:00'
      AND (ends_at IS NULL OR ends_at >= TIMESTAMP '2024-01-15 12:00:00')
),
enrolled AS (
    SELECT b.branch_id, c.campaign_id
    FROM (SELECT branch_id, opted_in, unnest(campaigns) AS c FROM branches) b
    JOIN actions a ON a.campaign_id = b.c.campaign_id
    WHERE b.c.disabled IS NOT TRUE AND list_contains(b.opted_in, a.action_type)
),
products AS (
    SELECT campaign_id, action_type, p.sku_id, p.quantity, p.disabled
    FROM (SELECT campaign_id, action_type, unnest(products) AS p FROM actions)
)
SELECT e.branch_id, p.sku_id, CAST(max(trunc(p.quantity)) AS INTEGER) AS target,
       bool_or(p.action_type = 'MANDATORY_MATRIX') AS mandatory
FROM (SELECT DISTINCT branch_id, campaign_id FROM enrolled) e
JOIN products p ON p.campaign_id = e.campaign_id
JOIN skus s ON s.sku_id = p.sku_id AND s.active IS TRUE
WHERE p.disabled IS NOT TRUE AND p.sku_id IS NOT NULL AND p.sku_id <> 0
GROUP BY e.branch_id, p.sku_id
