-- Programme B unexpired same-region recommended suppliers for branches with a price tolerance.
WITH b_actions AS (
    SELECT * FROM campaigns
    WHERE programme = 'B' AND disabled IS NOT TRUE
      AND starts_at <= TIMESTAMP '2024-01-15 12:00:00'
      AND (ends_at IS NULL OR ends_at >= TIMESTAMP '2024-01-15 12:00:00')
),
b_enrolled AS (
    SELECT DISTINCT b.branch_id, a.campaign_id
    FROM (SELECT branch_id, opted_in, unnest(campaigns) AS c FROM branches) b
    JOIN b_actions a ON a.campaign_id = b.c.campaign_id
    WHERE b.c.disabled IS NOT TRUE AND list_contains(b.opted_in, a.action_type)
),
b_items AS (
    SELECT e.branch_id, a.campaign_id, a.action_type, p.item_id, p.sku_id, p.quantity
    FROM b_enrolled e JOIN b_actions a ON a.campaign_id = e.campaign_id,
         unnest(a.products) AS t(p)
    WHERE p.disabled IS NOT TRUE AND p.sku_id IN (SELECT sku_id FROM skus WHERE active IS TRUE)
      AND month(p.period) = 1
      AND ((a.action_type = '9' AND (p.quantity BETWEEN 0.5 AND 4.5 OR p.quantity BETWEEN 27.5 AND 31.5))
           OR a.action_type IN ('10', '13', '15', '16'))
),
prog_b AS (
    SELECT branch_id, sku_id, CAST(max(CASE WHEN quantity > 0 THEN 1 ELSE 0 END) AS INTEGER) AS target,
           bool_or(action_type = '9' AND quantity BETWEEN 27.5 AND 31.5) AS mandatory
    FROM b_items GROUP BY branch_id, sku_id
),
tol AS (
    SELECT branch_id, TRY_CAST(CASE WHEN trim(v) = '' THEN '0' ELSE replace(trim(v), ',', '.') END AS DECIMAL(15,5)) AS tolerance
    FROM (SELECT branch_id, x.value AS v FROM (SELECT branch_id, unnest(params) AS x FROM branches) WHERE x.name = 'price_tolerance')
),
b_sup AS (
    SELECT i.branch_id, i.sku_id, i.campaign_id, i.item_id, s.tax_code
    FROM b_items i JOIN b_actions a ON a.campaign_id = i.campaign_id, unnest(a.suppliers) AS t(s)
    WHERE s.item_id = i.item_id AND s.disabled IS NOT TRUE
      AND (s.ends_at IS NULL OR s.ends_at >= TIMESTAMP '2024-01-15 12:00:00')
),
opt_outs AS (
    SELECT branch_id, o.campaign_id, o.item_id
    FROM (SELECT branch_id, unnest(opt_outs) AS o FROM branches) WHERE o.ignored IS TRUE AND o.supplier_id IS NULL
)
SELECT DISTINCT x.branch_id, x.sku_id, p.party_id AS supplier_id, t.tolerance
FROM b_sup x
JOIN tol t ON t.branch_id = x.branch_id AND t.tolerance IS NOT NULL
JOIN parties p ON p.kind = 'supplier' AND p.disabled IS NOT TRUE AND trim(p.tax_code) = trim(x.tax_code)
JOIN branches b ON b.branch_id = x.branch_id AND b.region_code = p.region_code
WHERE NOT EXISTS (SELECT 1 FROM opt_outs o WHERE o.branch_id = x.branch_id AND o.item_id = x.item_id)
