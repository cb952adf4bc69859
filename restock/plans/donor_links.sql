-- Enabled donors of branches that take transfers, with the donor's newest run since 2024-01-14.
WITH links AS (
    SELECT DISTINCT branch_id, d.donor_id
    FROM (SELECT branch_id, unnest(donor_links) AS d FROM branches WHERE receives IS TRUE)
    WHERE d.disabled IS NOT TRUE
),
fresh AS (
    SELECT branch_id, max(run_id) AS run_id FROM demand_runs
    WHERE created_at >= TIMESTAMP '2024-01-14 00:00:00' AND created_at <= TIMESTAMP '2024-01-15 12:00:00'
    GROUP BY branch_id
)
SELECT l.branch_id, l.donor_id, f.run_id AS donor_run_id, coalesce(b.is_warehouse, false) AS donor_is_warehouse
FROM links l
LEFT JOIN fresh f ON f.branch_id = l.donor_id
LEFT JOIN branches b ON b.branch_id = l.donor_id
