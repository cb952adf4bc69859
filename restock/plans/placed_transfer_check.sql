-- Transfers of earlier orders against the donor's excess in its newest run at the time of the order.
WITH lines AS (
    SELECT l.line_id, l.donor_id, l.qty, o.created_at AS ordered_at, k.drug_id, k.form_id, b.is_warehouse
    FROM placed_lines l
    LEFT JOIN demand_runs o ON o.run_id = l.order_id
    LEFT JOIN skus k ON k.sku_id = l.sku_id
    LEFT JOIN branches b ON b.branch_id = l.donor_id
    WHERE l.donor_id IS NOT NULL
),
timed AS (
    SELECT l.*, (
        SELECT arg_max(r.run_id, (r.created_at, r.run_id)) FROM demand_runs r
        WHERE r.branch_id = l.donor_id AND r.created_at <= l.ordered_at
          AND r.created_at >= date_trunc('day', l.ordered_at) - INTERVAL 1 DAY) AS donor_run_id
    FROM lines l
),
spare AS (
    SELECT run_id, drug_id, form_id, excess FROM demand
    QUALIFY row_number() OVER (PARTITION BY run_id, drug_id, form_id ORDER BY demand_id) = 1
),
summed AS (
    SELECT t.*, s.excess,
           CASE WHEN donor_run_id IS NOT NULL AND t.drug_id IS NOT NULL
                THEN sum(qty) OVER (PARTITION BY donor_run_id, t.drug_id, t.form_id) END AS drawn
    FROM timed t
    LEFT JOIN spare s ON s.run_id = t.donor_run_id AND s.drug_id = t.drug_id AND s.form_id = t.form_id
)
SELECT line_id, donor_id, ordered_at, donor_run_id, excess, CAST(drawn AS BIGINT) AS drawn,
       CASE WHEN ordered_at IS NULL THEN 'unknown_order'
            WHEN is_warehouse THEN 'warehouse'
            WHEN donor_run_id IS NULL THEN 'no_run'
            WHEN coalesce(excess, 0) <= 0 THEN 'no_excess'
            WHEN drawn > excess THEN 'overdrawn'
            ELSE 'covered' END AS status
FROM summed
