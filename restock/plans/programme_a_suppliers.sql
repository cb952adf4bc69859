-- Programme A recommended suppliers per branch and SKU: same tax code, same region prefix, less opt-outs.
WITH a_actions AS (
    SELECT * FROM campaigns
    WHERE programme = 'A' AND disabled IS NOT TRUE AND state = 0
      AND starts_at <= TIMESTAMP '2024-01-15 12:00:00'
      AND (ends_at IS NULL OR ends_at >= TIMESTAMP '2024-01-15 12:00:00')
),
a_enrolled AS (
    SELECT DISTINCT b.branch_id, a.campaign_id
    FROM (SELECT branch_id, opted_in, unnest(campaigns) AS c FROM branches) b
    JOIN a_actions a ON a.campaign_id = b.c.campaign_id
    WHERE b.c.disabled IS NOT TRUE AND list_contains(b.opted_in, a.action_type)
),
a_items AS (
    SELECT e.branch_id, a.campaign_id, a.action_type, p.item_id, p.sku_id, p.quantity
    FROM a_enrolled e JOIN a_actions a ON a.campaign_id = e.campaign_id,
         unnest(a.products) AS t(p)
    WHERE p.disabled IS NOT TRUE AND p.sku_id IS NOT NULL AND p.sku_id <> 0
      AND p.sku_id IN (SELECT sku_id FROM skus WHERE active IS TRUE)
),
prog_a AS (
    SELECT branch_id, sku_id, CAST(max(trunc(quantity)) AS INTEGER) AS target,
           bool_or(action_type = 'MANDATORY_MATRIX') AS mandatory
    FROM a_items GROUP BY branch_id, sku_id
),
a_sup AS (
    SELECT i.branch_id, i.sku_id, i.campaign_id, i.item_id, s.tax_code
    FROM a_items i JOIN a_actions a ON a.campaign_id = i.campaign_id, unnest(a.suppliers) AS t(s)
    WHERE s.item_id = i.item_id AND s.disabled IS NOT TRUE
),
opt_outs AS (
    SELECT branch_id, o.campaign_id, o.item_id, o.supplier_id
    FROM (SELECT branch_id, unnest(opt_outs) AS o FROM branches) WHERE o.ignored IS TRUE
)
SELECT DISTINCT x.branch_id, x.sku_id, p.party_id AS supplier_id
FROM a_sup x
JOIN parties p ON p.kind = 'supplier' AND p.disabled IS NOT TRUE AND trim(p.tax_code) = trim(x.tax_code)
JOIN branches b ON b.branch_id = x.branch_id
JOIN parties c ON c.party_id = b.customer_id
WHERE substr(trim(p.tax_code), 1, 2) = substr(trim(c.tax_code), 1, 2)
  AND NOT EXISTS (SELECT 1 FROM opt_outs o WHERE o.branch_id = x.branch_id AND o.campaign_id = x.campaign_id
                  AND o.item_id = x.item_id AND o.supplier_id = p.party_id)
