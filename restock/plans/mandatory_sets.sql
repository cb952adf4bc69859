-- Flags of the three mandatory sets per branch and SKU, with the largest target.
WITH active AS (
    SELECT DISTINCT b.branch_id, m.matrix_id, m.is_exclusion
    FROM (SELECT m.*, unnest(m.branch_links) AS l FROM matrices m) m
    JOIN branches b ON b.branch_id = m.l.branch_id AND b.customer_id = m.customer_id
    WHERE m.disabled IS NOT TRUE AND m.for_orders IS TRUE AND m.l.disabled IS NOT TRUE
      AND m.valid_from <= DATE '2024-01-15' AND (m.valid_to IS NULL OR m.valid_to >= DATE '2024-01-15')
),
entries AS (
    SELECT matrix_id, e.item_id, e.sku_id, e.maker_mode, e.target_stock, e.order_floor, e.disabled, e.overrides, e.makers
    FROM (SELECT matrix_id, unnest(entries) AS e FROM matrices)
),
items AS (
    SELECT a.branch_id, a.matrix_id, a.is_exclusion, e.item_id, e.sku_id, s.drug_id, s.form_id, e.maker_mode, e.makers,
           CASE WHEN coalesce(CASE WHEN len(ov) > 0 THEN ov[1].target_stock ELSE e.target_stock END, 0) = 0 THEN 1
                ELSE CASE WHEN len(ov) > 0 THEN ov[1].target_stock ELSE e.target_stock END END AS target_stock,
           coalesce(CASE WHEN len(ov) > 0 THEN ov[1].order_floor ELSE e.order_floor END, 1) AS order_floor
    FROM active a
    JOIN (SELECT *, list_filter(coalesce(overrides, []), lambda x: x.category_id = 0) AS ov FROM entries) e
      ON e.matrix_id = a.matrix_id
    JOIN skus s ON s.sku_id = e.sku_id
    WHERE e.disabled IS NOT TRUE AND s.active IS TRUE
),
winner AS (
    SELECT branch_id, drug_id, form_id, matrix_id FROM (
        SELECT DISTINCT i.branch_id, i.drug_id, i.form_id, i.matrix_id, m.priority, m.created_at
        FROM items i JOIN matrices m ON m.matrix_id = i.matrix_id
        WHERE i.is_exclusion IS NOT TRUE
    )
    QUALIFY row_number() OVER (PARTITION BY branch_id, drug_id, form_id
                               ORDER BY priority ASC NULLS LAST, created_at DESC, matrix_id ASC) = 1
),
expanded AS (
    SELECT i.branch_id, s.sku_id, i.matrix_id, i.item_id, i.target_stock, i.order_floor, i.maker_mode
    FROM items i
    JOIN winner w ON w.branch_id = i.branch_id AND w.drug_id = i.drug_id AND w.form_id = i.form_id
                 AND w.matrix_id = i.matrix_id
    JOIN skus s ON s.drug_id = i.drug_id AND s.form_id = i.form_id AND s.active IS TRUE
    WHERE i.maker_mode = '0'
       OR (i.maker_mode = '1' AND EXISTS (SELECT 1 FROM unnest(i.makers) AS t(mk)
                                           WHERE mk.maker_id = s.maker_id AND mk.priority > 0))
       OR (i.maker_mode = '2' AND s.sku_id = i.sku_id)
),
best_item AS (
    SELECT * FROM expanded
    QUALIFY row_number() OVER (PARTITION BY branch_id, sku_id ORDER BY maker_mode, item_id) = 1
),
excluded_skus AS (
    SELECT DISTINCT i.branch_id, s.sku_id
    FROM items i JOIN skus s ON s.drug_id = i.drug_id AND s.form_id = i.form_id AND s.active IS TRUE
    WHERE i.is_exclusion IS TRUE
),
matrix_skus AS (
    SELECT coalesce(b.branch_id, x.branch_id) AS branch_id, coalesce(b.sku_id, x.sku_id) AS sku_id,
           b.matrix_id, b.item_id, b.target_stock, b.order_floor, (x.sku_id IS NOT NULL) AS excluded
    FROM best_item b FULL OUTER JOIN excluded_skus x ON x.branch_id = b.branch_id AND x.sku_id = b.sku_id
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
mandatory AS (
    SELECT branch_id, sku_id, bool_or(src = 'm') AS in_matrix, bool_or(src = 'a') AS in_a, bool_or(src = 'b') AS in_b,
           CAST(max(target) AS INTEGER) AS target
    FROM (
        SELECT branch_id, sku_id, 'm' AS src, target_stock AS target FROM matrix_skus
        WHERE excluded IS NOT TRUE AND matrix_id IS NOT NULL
        UNION ALL SELECT branch_id, sku_id, 'a', target FROM prog_a WHERE mandatory
        UNION ALL SELECT branch_id, sku_id, 'b', target FROM prog_b WHERE mandatory
    ) GROUP BY branch_id, sku_id
)
SELECT branch_id, sku_id, in_matrix, in_a, in_b, target FROM mandatory
