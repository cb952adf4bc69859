-- Programme recommendations with an offer priced within the branch's tolerance of the product's lowest price.
WITH cur AS (
    SELECT branch_id, run_id, price_list_id FROM demand_runs WHERE created_at <= TIMESTAMP '2024-01-15 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY created_at DESC, run_id DESC) = 1
),
usable AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY loaded_at DESC) = 1
),
usable_offers AS (
    SELECT * FROM usable
    WHERE price IS NOT NULL AND offer_stock IS NOT NULL AND min_qty IS NOT NULL AND pack IS NOT NULL
      AND pack > 0 AND min_qty > 0 AND price > 0 AND expiry IS NOT NULL
),
a_actions AS (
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
b_actions AS (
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
a_sup AS (
    SELECT i.branch_id, i.sku_id, i.campaign_id, i.item_id, s.tax_code
    FROM a_items i JOIN a_actions a ON a.campaign_id = i.campaign_id, unnest(a.suppliers) AS t(s)
    WHERE s.item_id = i.item_id AND s.disabled IS NOT TRUE
),
a_opt AS (
    SELECT branch_id, o.campaign_id, o.item_id, o.supplier_id
    FROM (SELECT branch_id, unnest(opt_outs) AS o FROM branches) WHERE o.ignored IS TRUE
),
rec_a AS (
    SELECT DISTINCT x.branch_id, x.sku_id, p.party_id AS supplier_id, CAST(0 AS DECIMAL(15,5)) AS tolerance, 'A' AS programme
    FROM a_sup x
    JOIN parties p ON p.kind = 'supplier' AND p.disabled IS NOT TRUE AND trim(p.tax_code) = trim(x.tax_code)
    JOIN branches b ON b.branch_id = x.branch_id
    JOIN parties c ON c.party_id = b.customer_id
    WHERE substr(trim(p.tax_code), 1, 2) = substr(trim(c.tax_code), 1, 2)
      AND NOT EXISTS (SELECT 1 FROM a_opt o WHERE o.branch_id = x.branch_id AND o.campaign_id = x.campaign_id
                      AND o.item_id = x.item_id AND o.supplier_id = p.party_id)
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
b_opt AS (
    SELECT branch_id, o.campaign_id, o.item_id
    FROM (SELECT branch_id, unnest(opt_outs) AS o FROM branches) WHERE o.ignored IS TRUE AND o.supplier_id IS NULL
),
rec_b AS (
    SELECT DISTINCT x.branch_id, x.sku_id, p.party_id AS supplier_id, t.tolerance, 'B' AS programme
    FROM b_sup x
    JOIN tol t ON t.branch_id = x.branch_id AND t.tolerance IS NOT NULL
    JOIN parties p ON p.kind = 'supplier' AND p.disabled IS NOT TRUE AND trim(p.tax_code) = trim(x.tax_code)
    JOIN branches b ON b.branch_id = x.branch_id AND b.region_code = p.region_code
    WHERE NOT EXISTS (SELECT 1 FROM b_opt o WHERE o.branch_id = x.branch_id AND o.item_id = x.item_id)
),
recs AS (SELECT * FROM rec_a UNION ALL SELECT * FROM rec_b),
priced AS (
    SELECT r.*, k.drug_id, k.form_id,
           (SELECT min(o.price) FROM usable_offers o JOIN cur c ON c.price_list_id = o.price_list_id
             WHERE c.branch_id = r.branch_id AND o.sku_id = r.sku_id AND o.supplier_id = r.supplier_id) AS price,
           (SELECT min(o.price) FROM usable_offers o JOIN cur c ON c.price_list_id = o.price_list_id
             WHERE c.branch_id = r.branch_id AND o.drug_id = k.drug_id AND o.form_id = k.form_id) AS lowest
    FROM recs r JOIN skus k ON k.sku_id = r.sku_id
)
SELECT branch_id, sku_id, supplier_id, programme, price FROM priced
WHERE price IS NOT NULL AND (tolerance <= 0 OR 100 * price <= lowest * (100 + tolerance))
