-- Demand rows of each branch's current run with a positive need or in a substitute group, less delisted products.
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
)
SELECT r.demand_id, r.branch_id, r.run_id, r.drug_id, r.form_id, CAST(r.need_ AS INTEGER) AS need,
       CAST(round(20 * r.daily_sales) AS INTEGER) AS cover_cap
FROM rows r LEFT JOIN owner_of o ON o.branch_id = r.branch_id
WHERE (r.need_ > 0 OR EXISTS (
          SELECT 1 FROM grp g WHERE g.owner_id = o.owner_id AND g.drug_id = r.drug_id AND g.form_id = r.form_id))
  AND NOT EXISTS (
          SELECT 1 FROM delisted x WHERE x.branch_id = r.branch_id AND x.drug_id = r.drug_id AND x.form_id = r.form_id)
