-- Winning matrix items expanded to SKUs by maker mode, with exclusion flags.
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
best AS (
    SELECT * FROM expanded
    QUALIFY row_number() OVER (PARTITION BY branch_id, sku_id ORDER BY maker_mode, item_id) = 1
),
excluded AS (
    SELECT DISTINCT i.branch_id, s.sku_id
    FROM items i JOIN skus s ON s.drug_id = i.drug_id AND s.form_id = i.form_id AND s.active IS TRUE
    WHERE i.is_exclusion IS TRUE
)
SELECT coalesce(b.branch_id, x.branch_id) AS branch_id, coalesce(b.sku_id, x.sku_id) AS sku_id,
       b.matrix_id, b.item_id, CAST(b.target_stock AS INTEGER) AS target_stock,
       CAST(b.order_floor AS DECIMAL(15,5)) AS order_floor, (x.sku_id IS NOT NULL) AS excluded
FROM best b FULL OUTER JOIN excluded x ON x.branch_id = b.branch_id AND x.sku_id = b.sku_id
