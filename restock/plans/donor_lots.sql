-- Lots each recipient may take from its donors: warehouses whole lots, shops their product excess.
WITH links AS (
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
)
SELECT branch_id, donor_id, lot_id, sku_id, lot_qty, lot_cap, expiry FROM donor_lots WHERE lot_cap > 0
