-- Each branch's budget for 2024-01-15 (the larger plan, default 0) and whether it applies.
WITH prof AS (
    SELECT customer_id, p.profile_id, p.is_default, p.max_idle_days, p.use_budget,
           p.exclude_discounted, p.shelf_months, p.disabled
    FROM (SELECT party_id AS customer_id, unnest(profiles) AS p FROM parties WHERE profiles IS NOT NULL)
),
links AS (
    SELECT branch_id, customer_id, l.profile_id, l.disabled AS link_disabled
    FROM (SELECT branch_id, customer_id, unnest(profile_links) AS l FROM branches WHERE profile_links IS NOT NULL)
),
own AS (
    SELECT l.branch_id, min(p.profile_id) AS profile_id
    FROM links l JOIN prof p ON p.customer_id = l.customer_id AND p.profile_id = l.profile_id
    WHERE l.link_disabled IS NOT TRUE AND p.disabled IS NOT TRUE AND p.is_default IS NOT TRUE
    GROUP BY l.branch_id
),
dflt AS (
    SELECT customer_id, min(profile_id) AS profile_id
    FROM prof WHERE is_default IS TRUE AND disabled IS NOT TRUE
    GROUP BY customer_id
),
chosen AS (
    SELECT b.branch_id, b.customer_id,
           CASE WHEN op.profile_id IS NOT NULL AND op.max_idle_days IS NOT NULL THEN op.profile_id
                ELSE d.profile_id END AS profile_id
    FROM branches b
    LEFT JOIN own o ON o.branch_id = b.branch_id
    LEFT JOIN prof op ON op.customer_id = b.customer_id AND op.profile_id = o.profile_id
    LEFT JOIN dflt d ON d.customer_id = b.customer_id
),
profile AS (
    SELECT c.branch_id, p.use_budget
    FROM chosen c LEFT JOIN prof p ON p.customer_id = c.customer_id AND p.profile_id = c.profile_id
),
plans AS (
    SELECT branch_id, max(x.budget) AS budget
    FROM (SELECT branch_id, unnest(budgets) AS x FROM branches)
    WHERE x.plan_date = DATE '2024-01-15'
    GROUP BY branch_id
)
SELECT b.branch_id, CAST(coalesce(pl.budget, 0) AS DECIMAL(15,5)) AS budget,
       (pr.use_budget IS TRUE AND coalesce(pl.budget, 0) > 0) AS uses_budget
FROM branches b
LEFT JOIN plans pl ON pl.branch_id = b.branch_id
LEFT JOIN profile pr ON pr.branch_id = b.branch_id
