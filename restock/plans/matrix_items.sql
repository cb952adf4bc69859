-- Enabled entries of active matrices resolved to products, with category-0 overrides and defaults.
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
)
SELECT branch_id, matrix_id, item_id, sku_id, drug_id, form_id, maker_mode, CAST(target_stock AS INTEGER) AS target_stock,
       CAST(order_floor AS DECIMAL(15,5)) AS order_floor
FROM items
