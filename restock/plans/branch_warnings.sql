-- Setup warnings per branch with a current run, in a fixed order.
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
member_products AS (
    SELECT DISTINCT m.drug_id, m.form_id
    FROM selected s
    JOIN grp g ON g.owner_id = s.owner_id AND g.drug_id = s.drug_id AND g.form_id = s.form_id
    JOIN grp m ON m.owner_id = g.owner_id AND m.head_drug_id = g.head_drug_id AND m.head_form_id = g.head_form_id
),
universe AS (
    SELECT DISTINCT k.sku_id FROM skus k
    WHERE k.active IS TRUE AND ((k.drug_id, k.form_id) IN (SELECT drug_id, form_id FROM selected)
                                OR (k.drug_id, k.form_id) IN (SELECT drug_id, form_id FROM member_products))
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
pool AS (
    SELECT c.branch_id, o.offer_id, o.sku_id, o.drug_id, o.form_id, o.maker_id, o.supplier_id, o.price, o.offer_stock,
           o.min_qty, o.pack, o.expiry, o.discounted, m.matrix_id, m.target_stock, m.order_floor,
           coalesce(m.excluded, false) AS excluded
    FROM cur c
    JOIN usable_offers o ON o.price_list_id = c.price_list_id
    LEFT JOIN matrix_skus m ON m.branch_id = c.branch_id AND m.sku_id = o.sku_id
    WHERE o.sku_id IN (SELECT sku_id FROM universe)
),
sweights AS (
    SELECT branch_id, supplier_id, min(CAST(round(coalesce(coefficient, 1), 0) AS DECIMAL(18,0))) AS weight
    FROM (SELECT branch_id, s.supplier_id, s.coefficient, s.selected
          FROM (SELECT branch_id, unnest(supplier_links) AS s FROM branches))
    WHERE selected IS TRUE AND supplier_id IN (SELECT party_id FROM parties WHERE kind = 'supplier')
    GROUP BY branch_id, supplier_id
),
prio AS (SELECT * FROM maker_priorities WHERE in_use IS TRUE),
mw_own AS (
    SELECT p.owner_id, k.sku_id, k.drug_id, k.form_id, p.priority, 1 AS src
    FROM prio p JOIN skus k ON k.drug_id = p.drug_id AND k.form_id = p.form_id AND k.maker_id = p.maker_id
),
mw_inherited AS (
    SELECT h.owner_id, k.sku_id, k.drug_id, k.form_id, p.priority, 0 AS src
    FROM heads h
    JOIN skus k ON k.drug_id = h.drug_id AND k.form_id = h.form_id
    JOIN prio p ON p.owner_id = h.owner_id AND p.drug_id = h.head_drug_id AND p.form_id = h.head_form_id
               AND p.maker_id = k.maker_id
),
mw_picked AS (
    SELECT * FROM (SELECT * FROM mw_own UNION ALL SELECT * FROM mw_inherited)
    QUALIFY row_number() OVER (PARTITION BY owner_id, sku_id ORDER BY src) = 1
),
mw_max AS (SELECT owner_id, drug_id, form_id, max(priority) AS mx FROM prio GROUP BY ALL),
mweights AS (
    SELECT pk.owner_id, pk.sku_id,
           CASE WHEN pk.priority IS NULL OR pk.priority = 0 THEN coalesce(hm.mx, 0) + 1 ELSE pk.priority END AS weight
    FROM mw_picked pk
    LEFT JOIN heads h ON h.owner_id = pk.owner_id AND h.drug_id = pk.drug_id AND h.form_id = pk.form_id
    LEFT JOIN mw_max hm ON hm.owner_id = pk.owner_id AND hm.drug_id = coalesce(h.head_drug_id, pk.drug_id)
                       AND hm.form_id = coalesce(h.head_form_id, pk.form_id)
),
links AS (
    SELECT DISTINCT branch_id, d.donor_id
    FROM (SELECT branch_id, unnest(donor_links) AS d FROM branches WHERE receives IS TRUE)
    WHERE d.disabled IS NOT TRUE
),
fresh AS (
    SELECT branch_id, max(run_id) AS run_id FROM demand_runs
    WHERE created_at >= TIMESTAMP '2024-01-14 00:00:00' AND created_at <= TIMESTAMP '2024-01-15 12:00:00'
    GROUP BY branch_id
),
donor_links AS (
    SELECT l.branch_id, l.donor_id, f.run_id AS donor_run_id, coalesce(b.is_warehouse, false) AS donor_is_warehouse
    FROM links l LEFT JOIN fresh f ON f.branch_id = l.donor_id LEFT JOIN branches b ON b.branch_id = l.donor_id
),
lot_rows AS (
    SELECT l.lot_id, l.branch_id, l.sku_id, l.qty, coalesce(l.expiry, f.expiry) AS expiry
    FROM lots l LEFT JOIN lots f ON f.lot_id = l.first_lot_id AND l.first_lot_id <> l.lot_id
    WHERE l.disabled IS NOT TRUE AND l.qty > 0.001
),
excess AS (
    SELECT run_id, drug_id, form_id, excess FROM (SELECT DISTINCT * FROM demand) WHERE excess > 0
    QUALIFY row_number() OVER (PARTITION BY run_id, drug_id, form_id ORDER BY demand_id) = 1
),
donor_lots AS (
    SELECT dl.branch_id, dl.donor_id, r.lot_id, r.sku_id, k.drug_id, k.form_id, r.qty AS lot_qty,
           CAST(CASE WHEN dl.donor_is_warehouse THEN trunc(r.qty) ELSE e.excess END AS INTEGER) AS lot_cap, r.expiry
    FROM donor_links dl
    JOIN lot_rows r ON r.branch_id = dl.donor_id
    JOIN skus k ON k.sku_id = r.sku_id
    LEFT JOIN excess e ON e.run_id = dl.donor_run_id AND e.drug_id = k.drug_id AND e.form_id = k.form_id
),
budget AS (
    SELECT b.branch_id, (pf.use_budget IS TRUE AND coalesce(pl.budget, 0) > 0) AS uses_budget, pf.use_budget
    FROM branches b
    LEFT JOIN (SELECT branch_id, max(x.budget) AS budget FROM (SELECT branch_id, unnest(budgets) AS x FROM branches)
               WHERE x.plan_date = DATE '2024-01-15' GROUP BY branch_id) pl ON pl.branch_id = b.branch_id
    LEFT JOIN profile pf ON pf.branch_id = b.branch_id
),
empty_run AS (
    SELECT NOT EXISTS (SELECT 1 FROM pool) AND NOT EXISTS (SELECT 1 FROM donor_lots WHERE lot_cap > 0) AS empty
)
SELECT c.branch_id, list_filter([
        CASE WHEN NOT coalesce(bu.uses_budget, false) AND bu.use_budget IS TRUE THEN 'no_budget' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM sweights w WHERE w.branch_id = c.branch_id) THEN 'no_suppliers' END,
        CASE WHEN EXISTS (SELECT 1 FROM donor_links dl WHERE dl.branch_id = c.branch_id)
              AND NOT EXISTS (SELECT 1 FROM donor_links dl WHERE dl.branch_id = c.branch_id AND dl.donor_run_id IS NOT NULL)
             THEN 'no_fresh_donor' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM maker_priorities mp JOIN owner_of o ON o.owner_id = mp.owner_id
                              WHERE o.branch_id = c.branch_id AND mp.in_use IS TRUE) THEN 'no_maker_priorities' END,
        CASE WHEN (SELECT empty FROM empty_run) THEN 'empty_pool' END
    ], lambda x: x IS NOT NULL) AS warnings
FROM cur c LEFT JOIN budget bu ON bu.branch_id = c.branch_id
