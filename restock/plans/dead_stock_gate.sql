-- Whether each selected demand row may be served by each active SKU of its product, from idle days and met targets.
WITH cur AS (
    SELECT branch_id, run_id, price_list_id FROM demand_runs WHERE created_at <= TIMESTAMP '2024-01-15 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY created_at DESC, run_id DESC) = 1
),
grp AS (
    SELECT s.owner_id, s.drug_id, s.form_id,
           CASE WHEN p.member_id IS NOT NULL AND p.owner_id = s.owner_id AND p.disabled IS NOT TRUE
                THEN p.drug_id ELSE s.default_drug_id END AS head_drug_id,
           CASE WHEN p.member_id IS NOT NULL AND p.owner_id = s.owner_id AND p.disabled IS NOT TRUE
                THEN p.form_id ELSE s.default_form_id END AS head_form_id
    FROM substitutes s LEFT JOIN substitutes p ON p.member_id = s.parent_member_id
    WHERE s.disabled IS NOT TRUE AND s.default_disabled IS NOT TRUE
),
heads AS (
    SELECT owner_id, drug_id, form_id, head_drug_id, head_form_id FROM grp
    QUALIFY row_number() OVER (PARTITION BY owner_id, drug_id, form_id ORDER BY head_drug_id, head_form_id) = 1
),
owner_of AS (
    SELECT b.branch_id, c.owner_id FROM branches b LEFT JOIN parties c ON c.party_id = b.customer_id
),
delisted AS (
    SELECT branch_id, x.drug_id, x.form_id
    FROM (SELECT branch_id, unnest(delisted) AS x FROM branches) WHERE x.disabled IS NOT TRUE
),
drows AS (
    SELECT DISTINCT d.*, cur.branch_id,
           CASE WHEN d.sales_need IS NULL OR d.sales_need = 0 THEN d.matrix_need ELSE d.sales_need END AS need_
    FROM demand d JOIN cur ON cur.run_id = d.run_id
),
selected AS (
    SELECT r.demand_id, r.branch_id, r.run_id, r.drug_id, r.form_id, o.owner_id,
           CAST(r.need_ AS INTEGER) AS need, CAST(round(20 * r.daily_sales) AS INTEGER) AS cover_cap,
           r.stock, r.in_transit, r.idle_days, r.efficiency
    FROM drows r LEFT JOIN owner_of o ON o.branch_id = r.branch_id
    WHERE (r.need_ > 0 OR EXISTS (
              SELECT 1 FROM grp g WHERE g.owner_id = o.owner_id AND g.drug_id = r.drug_id AND g.form_id = r.form_id))
      AND NOT EXISTS (
              SELECT 1 FROM delisted x WHERE x.branch_id = r.branch_id AND x.drug_id = r.drug_id AND x.form_id = r.form_id)
),
with_head AS (
    SELECT s.*, coalesce(h.head_drug_id, s.drug_id) AS hd, coalesce(h.head_form_id, s.form_id) AS hf
    FROM selected s LEFT JOIN heads h ON h.owner_id = s.owner_id AND h.drug_id = s.drug_id AND h.form_id = s.form_id
),
head_rows AS (
    SELECT * FROM selected
    QUALIFY row_number() OVER (PARTITION BY run_id, drug_id, form_id ORDER BY demand_id) = 1
),
inherited AS (
    SELECT w.demand_id, w.branch_id, w.owner_id, w.drug_id, w.form_id, w.hd AS head_drug_id, w.hf AS head_form_id,
           (w.drug_id = w.hd AND w.form_id = w.hf) AS is_head, w.efficiency,
           CASE WHEN w.drug_id = w.hd AND w.form_id = w.hf THEN w.need ELSE h.need END AS need,
           CASE WHEN w.drug_id = w.hd AND w.form_id = w.hf THEN w.cover_cap ELSE h.cover_cap END AS cover_cap,
           CASE WHEN w.drug_id = w.hd AND w.form_id = w.hf THEN w.stock ELSE h.stock END AS stock,
           CASE WHEN w.drug_id = w.hd AND w.form_id = w.hf THEN w.in_transit ELSE h.in_transit END AS in_transit,
           CASE WHEN w.drug_id = w.hd AND w.form_id = w.hf THEN w.idle_days ELSE h.idle_days END AS idle_days
    FROM with_head w
    LEFT JOIN head_rows h ON h.run_id = w.run_id AND h.drug_id = w.hd AND h.form_id = w.hf
),
prof AS (
    SELECT customer_id, p.profile_id, p.is_default, p.max_idle_days, p.use_budget,
           p.exclude_discounted, p.shelf_months, p.disabled
    FROM (SELECT party_id AS customer_id, unnest(profiles) AS p FROM parties WHERE profiles IS NOT NULL)
),
plinks AS (
    SELECT branch_id, customer_id, l.profile_id, l.disabled AS link_disabled
    FROM (SELECT branch_id, customer_id, unnest(profile_links) AS l FROM branches WHERE profile_links IS NOT NULL)
),
own_prof AS (
    SELECT l.branch_id, min(p.profile_id) AS profile_id
    FROM plinks l JOIN prof p ON p.customer_id = l.customer_id AND p.profile_id = l.profile_id
    WHERE l.link_disabled IS NOT TRUE AND p.disabled IS NOT TRUE AND p.is_default IS NOT TRUE
    GROUP BY l.branch_id
),
dflt_prof AS (
    SELECT customer_id, min(profile_id) AS profile_id
    FROM prof WHERE is_default IS TRUE AND disabled IS NOT TRUE GROUP BY customer_id
),
chosen_prof AS (
    SELECT b.branch_id, b.customer_id,
           CASE WHEN op.profile_id IS NOT NULL AND op.max_idle_days IS NOT NULL THEN op.profile_id
                ELSE d.profile_id END AS profile_id
    FROM branches b
    LEFT JOIN own_prof o ON o.branch_id = b.branch_id
    LEFT JOIN prof op ON op.customer_id = b.customer_id AND op.profile_id = o.profile_id
    LEFT JOIN dflt_prof d ON d.customer_id = b.customer_id
),
profile AS (
    SELECT c.branch_id, p.profile_id, p.max_idle_days, p.use_budget, p.exclude_discounted, p.shelf_months
    FROM chosen_prof c LEFT JOIN prof p ON p.customer_id = c.customer_id AND p.profile_id = c.profile_id
),
active AS (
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
),
gate_rows AS (
    SELECT i.demand_id, i.branch_id, k.sku_id, i.stock, i.in_transit, i.need, i.idle_days, p.max_idle_days,
           coalesce(ms.in_matrix, false) AS in_m, coalesce(ms.in_a, false) AS in_a, coalesce(ms.in_b, false) AS in_b,
           pa.target AS t_a, pb.target AS t_b, mk.target_stock AS t_m
    FROM inherited i
    JOIN skus k ON k.drug_id = i.drug_id AND k.form_id = i.form_id AND k.active IS TRUE
    LEFT JOIN profile p ON p.branch_id = i.branch_id
    LEFT JOIN mandatory ms ON ms.branch_id = i.branch_id AND ms.sku_id = k.sku_id
    LEFT JOIN prog_a pa ON pa.branch_id = i.branch_id AND pa.sku_id = k.sku_id
    LEFT JOIN prog_b pb ON pb.branch_id = i.branch_id AND pb.sku_id = k.sku_id
    LEFT JOIN matrix_skus mk ON mk.branch_id = i.branch_id AND mk.sku_id = k.sku_id
),
gate AS (
    SELECT demand_id, sku_id, coalesce(
        (NOT in_m AND NOT in_a AND NOT in_b AND coalesce(coalesce(idle_days, 0) < max_idle_days, false))
        OR (in_a AND (NOT ((stock + in_transit >= coalesce(t_a, 0) AND need < coalesce(t_a, 0))
                           AND coalesce(idle_days, 0) >= max_idle_days)) IS NOT FALSE)
        OR (in_b AND (stock + in_transit >= t_b AND need < t_b) IS NOT TRUE)
        OR (in_m AND (stock + in_transit >= t_m AND need < t_m) IS NOT TRUE), false) AS passes
    FROM gate_rows
)
SELECT demand_id, sku_id, passes FROM gate
