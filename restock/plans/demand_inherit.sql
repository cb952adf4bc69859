-- Selected demand rows with their group head; members copy the head row's needs and stock figures.
WITH cur AS (
    SELECT branch_id, run_id FROM (
        SELECT branch_id, run_id,
               row_number() OVER (PARTITION BY branch_id ORDER BY created_at DESC, run_id DESC) AS rn
        FROM demand_runs WHERE created_at <= TIMESTAMP '2024-01-15 12:00:00'
    ) WHERE rn = 1
),
grp AS (
    SELECT owner_id, drug_id, form_id FROM substitutes
    WHERE disabled IS NOT TRUE AND default_disabled IS NOT TRUE
),
owner_of AS (
    SELECT b.branch_id, c.owner_id FROM branches b LEFT JOIN parties c ON c.party_id = b.customer_id
),
delisted AS (
    SELECT branch_id, x.drug_id, x.form_id
    FROM (SELECT branch_id, unnest(delisted) AS x FROM branches) WHERE x.disabled IS NOT TRUE
),
rows AS (
    SELECT DISTINCT d.*, cur.branch_id,
           CASE WHEN d.sales_need IS NULL OR d.sales_need = 0 THEN d.matrix_need ELSE d.sales_need END AS need_
    FROM demand d JOIN cur ON cur.run_id = d.run_id
),
selected AS (
    SELECT r.demand_id, r.branch_id, r.run_id, r.drug_id, r.form_id, o.owner_id,
           CAST(r.need_ AS INTEGER) AS need, CAST(round(20 * r.daily_sales) AS INTEGER) AS cover_cap,
           r.stock, r.in_transit, r.idle_days
    FROM rows r LEFT JOIN owner_of o ON o.branch_id = r.branch_id
    WHERE (r.need_ > 0 OR EXISTS (
              SELECT 1 FROM grp g WHERE g.owner_id = o.owner_id AND g.drug_id = r.drug_id AND g.form_id = r.form_id))
      AND NOT EXISTS (
              SELECT 1 FROM delisted x WHERE x.branch_id = r.branch_id AND x.drug_id = r.drug_id AND x.form_id = r.form_id)
),
heads AS (
    SELECT owner_id, drug_id, form_id, head_drug_id, head_form_id FROM (
        SELECT s.owner_id, s.drug_id, s.form_id,
               CASE WHEN p.member_id IS NOT NULL AND p.owner_id = s.owner_id AND p.disabled IS NOT TRUE
                    THEN p.drug_id ELSE s.default_drug_id END AS head_drug_id,
               CASE WHEN p.member_id IS NOT NULL AND p.owner_id = s.owner_id AND p.disabled IS NOT TRUE
                    THEN p.form_id ELSE s.default_form_id END AS head_form_id
        FROM substitutes s LEFT JOIN substitutes p ON p.member_id = s.parent_member_id
        WHERE s.disabled IS NOT TRUE AND s.default_disabled IS NOT TRUE
    ) QUALIFY row_number() OVER (PARTITION BY owner_id, drug_id, form_id ORDER BY head_drug_id, head_form_id) = 1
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
    SELECT w.demand_id, w.branch_id, w.hd AS head_drug_id, w.hf AS head_form_id,
           (w.drug_id = w.hd AND w.form_id = w.hf) AS is_head,
           CASE WHEN w.drug_id = w.hd AND w.form_id = w.hf THEN w.need ELSE h.need END AS need,
           CASE WHEN w.drug_id = w.hd AND w.form_id = w.hf THEN w.cover_cap ELSE h.cover_cap END AS cover_cap,
           CASE WHEN w.drug_id = w.hd AND w.form_id = w.hf THEN w.stock ELSE h.stock END AS stock,
           CASE WHEN w.drug_id = w.hd AND w.form_id = w.hf THEN w.in_transit ELSE h.in_transit END AS in_transit,
           CASE WHEN w.drug_id = w.hd AND w.form_id = w.hf THEN w.idle_days ELSE h.idle_days END AS idle_days
    FROM with_head w
    LEFT JOIN head_rows h ON h.run_id = w.run_id AND h.drug_id = w.hd AND h.form_id = w.hf
)
SELECT demand_id, branch_id, head_drug_id, head_form_id, need, cover_cap, stock, in_transit, idle_days
FROM inherited
