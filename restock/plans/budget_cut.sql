-- Purchase lines after the budget cut: the least efficient unprotected lines beyond the room left are zeroed.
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
targets AS (
    SELECT ms.branch_id, k.drug_id, k.form_id, max(ms.target) AS target
    FROM mandatory ms JOIN skus k ON k.sku_id = ms.sku_id GROUP BY ALL
),
raised AS (
    SELECT i.*, i.need AS need_before,
           CASE WHEN t.target - i.stock - i.in_transit IS NOT NULL
                THEN greatest(t.target - i.stock - i.in_transit, 0) END AS lift
    FROM inherited i
    LEFT JOIN targets t ON t.branch_id = i.branch_id AND t.drug_id = i.drug_id AND t.form_id = i.form_id
),
uplifted AS (
    SELECT * EXCLUDE (need, lift), coalesce(lift > need, false) AS uplifted,
           CAST(CASE WHEN coalesce(lift > need, false) THEN lift ELSE need END AS INTEGER) AS need
    FROM raised
),
head_row AS (
    SELECT branch_id, head_drug_id, head_form_id, demand_id AS group_demand_id, need AS head_need FROM uplifted
    WHERE is_head
    QUALIFY row_number() OVER (PARTITION BY branch_id, head_drug_id, head_form_id ORDER BY demand_id) = 1
),
up_need AS (
    SELECT branch_id, head_drug_id, head_form_id, max(need) AS up_need FROM uplifted WHERE uplifted GROUP BY ALL
),
udemand AS (
    SELECT u.*, CAST(coalesce(un.up_need, h.head_need) AS INTEGER) AS group_need, h.group_demand_id,
           (u.need IS NULL OR u.need = 0 OR h.group_demand_id IS NULL) AS complete
    FROM uplifted u
    LEFT JOIN head_row h ON h.branch_id = u.branch_id AND h.head_drug_id = u.head_drug_id AND h.head_form_id = u.head_form_id
    LEFT JOIN up_need un ON un.branch_id = u.branch_id AND un.head_drug_id = u.head_drug_id
                        AND un.head_form_id = u.head_form_id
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
shelf AS (
    SELECT b.branch_id, coalesce(b.shelf_days, 180) AS shelf_days FROM branches b
),
open_groups AS (
    SELECT d.* FROM udemand d WHERE d.demand_id = d.group_demand_id AND NOT d.complete
),
product_rows AS (
    SELECT * FROM udemand QUALIFY row_number() OVER (PARTITION BY branch_id, drug_id, form_id ORDER BY demand_id) = 1
),
lot_cands AS (
    SELECT g.branch_id, g.head_drug_id, g.head_form_id, g.demand_id AS head_demand_id, g.group_need,
           r.stock, r.in_transit, r.need_before, r.idle_days, l.lot_id, l.donor_id, l.sku_id, l.drug_id AS lot_drug_id,
           l.form_id AS lot_form_id, l.lot_qty, l.lot_cap, l.expiry
    FROM open_groups g
    JOIN donor_lots l ON l.branch_id = g.branch_id AND l.lot_cap > 0
    JOIN skus k ON k.sku_id = l.sku_id AND k.active IS TRUE
    JOIN product_rows r ON r.branch_id = g.branch_id AND r.drug_id = l.drug_id AND r.form_id = l.form_id
                       AND r.head_drug_id = g.head_drug_id AND r.head_form_id = g.head_form_id
),
lot_gate AS (
    SELECT c.*, p.max_idle_days,
           coalesce(ms.in_matrix, false) AS in_m, coalesce(ms.in_a, false) AS in_a, coalesce(ms.in_b, false) AS in_b,
           pa.target AS t_a, pb.target AS t_b, mk.target_stock AS t_m, coalesce(mk.excluded, false) AS excluded
    FROM lot_cands c
    LEFT JOIN profile p ON p.branch_id = c.branch_id
    LEFT JOIN mandatory ms ON ms.branch_id = c.branch_id AND ms.sku_id = c.sku_id
    LEFT JOIN prog_a pa ON pa.branch_id = c.branch_id AND pa.sku_id = c.sku_id
    LEFT JOIN prog_b pb ON pb.branch_id = c.branch_id AND pb.sku_id = c.sku_id
    LEFT JOIN matrix_skus mk ON mk.branch_id = c.branch_id AND mk.sku_id = c.sku_id
),
eligible AS (
    SELECT g.* FROM lot_gate g JOIN shelf s ON s.branch_id = g.donor_id
    WHERE NOT g.excluded AND date_diff('day', DATE '2024-01-15', g.expiry) >= s.shelf_days
      AND coalesce(
        (NOT in_m AND NOT in_a AND NOT in_b AND coalesce(coalesce(idle_days, 0) < max_idle_days, false))
        OR (in_a AND (NOT ((stock + in_transit >= coalesce(t_a, 0) AND need_before < coalesce(t_a, 0))
                           AND coalesce(idle_days, 0) >= max_idle_days)) IS NOT FALSE)
        OR (in_b AND (stock + in_transit >= t_b AND need_before < t_b) IS NOT TRUE)
        OR (in_m AND (stock + in_transit >= t_m AND need_before < t_m) IS NOT TRUE), false)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY branch_id, head_drug_id, head_form_id
                                 ORDER BY expiry ASC, lot_cap DESC, lot_qty DESC, lot_id ASC) AS rnk
    FROM eligible
),
single AS (
    SELECT * FROM ranked WHERE group_need > 0 AND lot_cap >= group_need
    QUALIFY row_number() OVER (PARTITION BY branch_id, head_drug_id, head_form_id ORDER BY rnk) = 1
),
multi AS (
    SELECT *, least(lot_cap, group_need - (sum(lot_cap) OVER (PARTITION BY branch_id, head_drug_id, head_form_id
                  ORDER BY rnk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - lot_cap)) AS take
    FROM ranked r
    WHERE group_need > 0 AND rnk <= 10
      AND NOT EXISTS (SELECT 1 FROM single s WHERE s.branch_id = r.branch_id AND s.head_drug_id = r.head_drug_id
                      AND s.head_form_id = r.head_form_id)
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
owners_b AS (SELECT party_id AS owner_id, block_mode, block_rules FROM parties WHERE kind = 'owner'),
rules AS (
    SELECT owner_id, r.rule_id, r.sku_id, r.maker_id, r.disabled, r.exceptions
    FROM (SELECT owner_id, unnest(block_rules) AS r FROM owners_b)
),
sku_rule AS (
    SELECT * FROM rules WHERE sku_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY owner_id, sku_id ORDER BY rule_id) = 1
),
maker_rule AS (
    SELECT * FROM rules WHERE maker_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY owner_id, maker_id ORDER BY rule_id) = 1
),
picks AS (
    SELECT branch_id, head_drug_id, head_form_id, lot_id, donor_id, sku_id, lot_drug_id, lot_form_id, group_need AS qty FROM single
    UNION ALL
    SELECT branch_id, head_drug_id, head_form_id, lot_id, donor_id, sku_id, lot_drug_id, lot_form_id, take FROM multi WHERE take > 0
),
first_rows AS (
    SELECT branch_id, drug_id, form_id, min(demand_id) AS demand_id FROM udemand GROUP BY ALL
),
head_of AS (
    SELECT DISTINCT branch_id, head_drug_id, head_form_id, group_demand_id FROM udemand WHERE group_demand_id IS NOT NULL
),
transfer_lines AS (
    SELECT coalesce(f.demand_id, h.group_demand_id) AS demand_id, p.branch_id, p.head_drug_id, p.head_form_id,
           p.lot_id, p.donor_id, p.sku_id, p.lot_drug_id AS drug_id, p.lot_form_id AS form_id, CAST(p.qty AS INTEGER) AS qty
    FROM picks p
    LEFT JOIN first_rows f ON f.branch_id = p.branch_id AND f.drug_id = p.lot_drug_id AND f.form_id = p.lot_form_id
    LEFT JOIN head_of h ON h.branch_id = p.branch_id AND h.head_drug_id = p.head_drug_id AND h.head_form_id = p.head_form_id
),
g_sub AS (SELECT branch_id, head_drug_id, head_form_id, sum(qty) AS g FROM transfer_lines GROUP BY ALL),
m_sub AS (SELECT demand_id, sum(qty) AS m FROM transfer_lines GROUP BY ALL),
net1 AS (
    SELECT u.*, u.need AS need_orig, gs.g,
           u.group_need - coalesce(gs.g, 0) AS gn1, u.need - coalesce(ms.m, 0) AS n1
    FROM udemand u
    LEFT JOIN g_sub gs ON gs.branch_id = u.branch_id AND gs.head_drug_id = u.head_drug_id AND gs.head_form_id = u.head_form_id
    LEFT JOIN m_sub ms ON ms.demand_id = u.demand_id
),
net2 AS (
    SELECT *, coalesce(g IS NOT NULL AND gn1 <= 0, false) AS closed FROM net1
),
netted AS (
    SELECT * EXCLUDE (need, group_need, complete, g, gn1, n1, closed),
           complete OR (closed AND coalesce(need_orig > 0, false)) OR (closed AND is_head) AS complete,
           CAST(CASE WHEN closed AND coalesce(need_orig > 0, false) THEN 0 ELSE n1 END AS INTEGER) AS need,
           CAST(CASE WHEN closed THEN 0 ELSE gn1 END AS INTEGER) AS group_need
    FROM net2
),
pcands AS (
    SELECT d.demand_id, d.branch_id, d.owner_id, d.drug_id, d.form_id, d.head_drug_id, d.head_form_id,
           d.need, d.group_need, d.cover_cap, d.stock, d.in_transit, d.idle_days, d.need_before, d.uplifted, d.efficiency, o.matrix_id, o.target_stock,
           o.order_floor, o.excluded, o.offer_id, o.sku_id, o.supplier_id, o.price, o.offer_stock, o.min_qty, o.pack, o.expiry,
           coalesce(d.group_need >= o.min_qty AND d.need % o.pack = 0, false) AS fit,
           o.price * w.weight * coalesce(mw.weight, 1) AS weighted,
           ob.block_mode, coalesce(sr.rule_id, mr.rule_id) AS rule_id,
           CASE WHEN sr.rule_id IS NOT NULL THEN sr.disabled ELSE mr.disabled END AS rule_disabled,
           CASE WHEN sr.rule_id IS NOT NULL THEN sr.exceptions ELSE mr.exceptions END AS rule_exceptions
    FROM netted d
    JOIN profile pf ON pf.branch_id = d.branch_id AND pf.profile_id IS NOT NULL
    JOIN pool o ON o.branch_id = d.branch_id AND o.drug_id = d.drug_id AND o.form_id = d.form_id
    JOIN sweights w ON w.branch_id = d.branch_id AND w.supplier_id = o.supplier_id
    LEFT JOIN mweights mw ON mw.owner_id = d.owner_id AND mw.sku_id = o.sku_id
    LEFT JOIN owners_b ob ON ob.owner_id = d.owner_id
    LEFT JOIN sku_rule sr ON sr.owner_id = d.owner_id AND sr.sku_id = o.sku_id
    LEFT JOIN maker_rule mr ON mr.owner_id = d.owner_id AND mr.maker_id = o.maker_id
    WHERE NOT d.complete
      AND NOT (coalesce(pf.exclude_discounted, false) AND coalesce(o.discounted, false))
),
punblocked AS (
    SELECT * FROM pcands
    WHERE NOT coalesce(
        CASE WHEN block_mode = 'deny' THEN (rule_id IS NOT NULL AND rule_disabled IS NOT TRUE)
             WHEN block_mode = 'allow' THEN NOT (rule_id IS NOT NULL AND rule_disabled IS NOT TRUE)
             ELSE false END
        AND NOT coalesce(list_bool_or(list_transform(coalesce(rule_exceptions, []),
                 lambda e: e.supplier_id = pcands.supplier_id AND e.disabled IS NOT TRUE)), false), false)
),
p_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY branch_id, head_drug_id, head_form_id
        ORDER BY fit DESC, weighted ASC, expiry DESC, offer_stock DESC, offer_id ASC, demand_id ASC) AS rnk
    FROM punblocked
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
),
limits AS (SELECT branch_id, coalesce(shelf_months, 6) AS limit_months FROM profile),
ordered AS (SELECT branch_id, drug_id, form_id, sum(qty) AS ordered FROM transfer_lines GROUP BY ALL),
ticked AS (
    SELECT DISTINCT matrix_id, s.supplier_id
    FROM (SELECT matrix_id, unnest(supplier_links) AS s FROM matrices) WHERE s.ticked IS TRUE
),
base AS (
    SELECT c.*, c.group_need AS n, c.min_qty AS m, c.pack AS r, c.cover_cap - coalesce(o.ordered, 0) AS hh,
           c.target_stock - c.stock - c.in_transit AS gap,
           coalesce(c.target_stock, 0) - coalesce(c.stock, 0) - coalesce(c.in_transit, 0) AS gap0,
           (c.matrix_id IS NOT NULL) AS is_matrix,
           (EXISTS (SELECT 1 FROM ticked t WHERE t.matrix_id = c.matrix_id AND t.supplier_id = c.supplier_id)
            OR NOT EXISTS (SELECT 1 FROM ticked t WHERE t.matrix_id = c.matrix_id)) AS allowed,
           12 * (year(c.expiry) - 2024) + month(c.expiry) - 1 >= l.limit_months AS months_ok,
           p.max_idle_days, coalesce(ms.in_matrix, false) AS in_m, coalesce(ms.in_a, false) AS in_a,
           coalesce(ms.in_b, false) AS in_b, pa.target AS t_a, pb.target AS t_b, mk.target_stock AS t_m
    FROM p_ranked c
    LEFT JOIN profile p ON p.branch_id = c.branch_id
    LEFT JOIN mandatory ms ON ms.branch_id = c.branch_id AND ms.sku_id = c.sku_id
    LEFT JOIN prog_a pa ON pa.branch_id = c.branch_id AND pa.sku_id = c.sku_id
    LEFT JOIN prog_b pb ON pb.branch_id = c.branch_id AND pb.sku_id = c.sku_id
    LEFT JOIN matrix_skus mk ON mk.branch_id = c.branch_id AND mk.sku_id = c.sku_id
    LEFT JOIN ordered o ON o.branch_id = c.branch_id AND o.drug_id = c.drug_id AND o.form_id = c.form_id
    LEFT JOIN limits l ON l.branch_id = c.branch_id
),
arith AS (
    SELECT *, n + r - n % r AS up, n - n % r AS down, CASE WHEN m = r THEN m ELSE m + r - m % r END AS lift FROM base
),
eligible_offers AS (
    SELECT * FROM arith
    WHERE coalesce(NOT excluded AND r > 0 AND months_ok AND CASE WHEN is_matrix THEN
              allowed AND (gap0 >= m OR m + r - m % r <= hh OR cover_cap = 0) AND gap % r = 0
          ELSE (n >= m OR lift <= hh) AND (n % r = 0 OR up <= hh OR (n > r AND down >= hh)) END, false)
      AND coalesce(
        (NOT in_m AND NOT in_a AND NOT in_b AND coalesce(coalesce(idle_days, 0) < max_idle_days, false))
        OR (in_a AND (NOT ((stock + in_transit >= coalesce(t_a, 0) AND need_before < coalesce(t_a, 0))
                           AND coalesce(idle_days, 0) >= max_idle_days)) IS NOT FALSE)
        OR (in_b AND (stock + in_transit >= t_b AND need_before < t_b) IS NOT TRUE)
        OR (in_m AND (stock + in_transit >= t_m AND need_before < t_m) IS NOT TRUE), false)
),
sized AS (
    SELECT *, CAST(trunc(CASE
        WHEN z > n THEN greatest(CAST(z AS DECIMAL(20,5)), order_floor)
        WHEN n >= m AND n % r = 0 THEN n
        WHEN n >= m AND up <= hh THEN up
        WHEN n >= m AND down >= hh THEN down
        WHEN n < m AND m % r = 0 AND m <= hh THEN m
        WHEN n < m AND lift <= hh THEN lift END) AS INTEGER) AS qty
    FROM (SELECT *, CASE WHEN is_matrix THEN CASE WHEN n > target_stock THEN n ELSE greatest(gap, 0) END ELSE 0 END AS z
          FROM eligible_offers)
),
rec_products AS (
    SELECT DISTINCT r.branch_id, k.drug_id, k.form_id, r.supplier_id
    FROM priced r JOIN skus k ON k.sku_id = r.sku_id
    WHERE r.price IS NOT NULL AND (r.tolerance <= 0 OR 100 * r.price <= r.lowest * (100 + r.tolerance))
),
tiered AS (
    SELECT s.*, rp.supplier_id IS NOT NULL AS rec, offer_stock - offer_stock % r AS part
    FROM sized s
    LEFT JOIN rec_products rp ON rp.branch_id = s.branch_id AND rp.drug_id = s.drug_id AND rp.form_id = s.form_id
                             AND rp.supplier_id = s.supplier_id
    WHERE s.qty IS NOT NULL AND s.qty > 0
),
tiered2 AS (
    SELECT *, CASE WHEN rec AND qty <= offer_stock THEN 1 WHEN NOT rec AND qty <= offer_stock THEN 2
                   WHEN rec AND qty > offer_stock AND part >= m THEN 3 WHEN NOT rec AND qty > offer_stock AND part >= m THEN 4
              END AS tier
    FROM tiered
),
chosen AS (
    SELECT *, CAST(CASE WHEN tier <= 2 THEN qty ELSE part END AS INTEGER) AS buy FROM tiered2 WHERE tier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_id, head_drug_id, head_form_id ORDER BY tier, rnk) = 1
),
purchases AS (
    SELECT c.* FROM chosen c
    WHERE NOT (c.uplifted AND NOT EXISTS (SELECT 1 FROM mandatory ms WHERE ms.branch_id = c.branch_id AND ms.sku_id = c.sku_id))
),
all_lines AS (
    SELECT demand_id, 'transfer' AS kind, lot_id, CAST(NULL AS BIGINT) AS offer_id, qty FROM transfer_lines
    UNION ALL SELECT demand_id, 'purchase', NULL, offer_id, buy FROM purchases
),
row_totals AS (
    SELECT l.demand_id, sum(l.qty) - max(u.need) AS excess,
           arg_min(l.lot_id, [-l.qty, l.lot_id]) FILTER (WHERE l.kind = 'transfer') AS largest_lot
    FROM all_lines l JOIN udemand u ON u.demand_id = l.demand_id GROUP BY l.demand_id
),
trimmed AS (
    SELECT l.demand_id, l.lot_id,
           CAST(CASE WHEN l.lot_id = t.largest_lot AND t.excess > 0 THEN greatest(l.qty - t.excess, 0) ELSE l.qty END AS INTEGER) AS qty
    FROM all_lines l LEFT JOIN row_totals t ON t.demand_id = l.demand_id
    WHERE l.kind = 'transfer'
),
budget AS (
    SELECT b.branch_id, coalesce(pl.budget, 0) AS budget, (pf.use_budget IS TRUE AND coalesce(pl.budget, 0) > 0) AS uses_budget
    FROM branches b
    LEFT JOIN (SELECT branch_id, max(x.budget) AS budget FROM (SELECT branch_id, unnest(budgets) AS x FROM branches)
               WHERE x.plan_date = DATE '2024-01-15' GROUP BY branch_id) pl ON pl.branch_id = b.branch_id
    LEFT JOIN profile pf ON pf.branch_id = b.branch_id
),
plines AS (
    SELECT p.demand_id, p.offer_id, p.branch_id, p.sku_id, p.drug_id, p.form_id, p.buy AS qty, p.efficiency,
           CAST(p.buy * p.price AS DECIMAL(25,2)) AS cost,
           EXISTS (SELECT 1 FROM mandatory ms WHERE ms.branch_id = p.branch_id AND ms.sku_id = p.sku_id) AS protected
    FROM purchases p
),
room AS (
    SELECT bu.branch_id, bu.uses_budget, bu.budget - coalesce(sum(l.cost) FILTER (WHERE l.protected), 0) AS room
    FROM budget bu LEFT JOIN plines l ON l.branch_id = bu.branch_id GROUP BY bu.branch_id, bu.uses_budget, bu.budget
),
running AS (
    SELECT l.*, r.room, r.uses_budget,
           sum(l.cost) OVER (PARTITION BY l.branch_id, l.protected
                             ORDER BY l.efficiency DESC NULLS LAST, l.drug_id, l.form_id, l.demand_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_cost
    FROM plines l JOIN room r ON r.branch_id = l.branch_id
),
cut AS (
    SELECT *, coalesce(uses_budget AND NOT protected AND run_cost > room, false) AS is_cut FROM running
)
SELECT demand_id, offer_id, CAST(CASE WHEN is_cut THEN 0 ELSE qty END AS INTEGER) AS qty,
       CAST(CASE WHEN is_cut THEN qty ELSE 0 END AS INTEGER) AS cut_qty
FROM cut
