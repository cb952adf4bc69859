-- Programme B SKUs per branch from this month's plan rows of running, opted-in actions.
WITH actions AS (
    SELECT * FROM campaigns
    WHERE programme = 'B' AND disabled IS NOT TRUE
      AND starts_at <= TIMESTAMP '2024-01-15 12:00:00'
      AND (ends_at IS NULL OR ends_at >= TIMESTAMP '2024-01-15 12:00:00')
),
enrolled AS (
    SELECT DISTINCT b.branch_id, a.campaign_id
    FROM (SELECT branch_id, opted_in, unnest(campaigns) AS c FROM branches) b
    JOIN actions a ON a.campaign_id = b.c.campaign_id
    WHERE b.c.disabled IS NOT TRUE AND list_contains(b.opted_in, a.action_type)
),
plan_rows AS (
    SELECT campaign_id, action_type, p.sku_id, p.quantity, p.period, p.disabled
    FROM (SELECT campaign_id, action_type, unnest(products) AS p FROM actions)
),
kept AS (
    SELECT e.branch_id, r.sku_id, r.quantity, r.action_type
    FROM enrolled e JOIN plan_rows r ON r.campaign_id = e.campaign_id
    JOIN skus s ON s.sku_id = r.sku_id AND s.active IS TRUE
    WHERE r.disabled IS NOT TRUE AND month(r.period) = 1
      AND ((r.action_type = '9' AND (r.quantity BETWEEN 0.5 AND 4.5 OR r.quantity BETWEEN 27.5 AND 31.5))
           OR r.action_type IN ('10', '13', '15', '16'))
)
SELECT branch_id, sku_id, CAST(max(CASE WHEN quantity > 0 THEN 1 ELSE 0 END) AS INTEGER) AS target,
       bool_or(action_type = '9' AND quantity BETWEEN 27.5 AND 31.5) AS mandatory
FROM kept GROUP BY branch_id, sku_id
