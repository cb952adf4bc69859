-- Block status of every usable offer for every owner.
WITH latest AS (
    SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY loaded_at DESC) = 1
),
usable AS (
    SELECT * FROM latest
    WHERE price IS NOT NULL AND offer_stock IS NOT NULL AND min_qty IS NOT NULL AND pack IS NOT NULL
      AND pack > 0 AND min_qty > 0 AND price > 0 AND expiry IS NOT NULL
),
owners AS (SELECT party_id AS owner_id, block_mode, block_rules FROM parties WHERE kind = 'owner'),
rules AS (
    SELECT owner_id, r.rule_id, r.sku_id, r.maker_id, r.disabled, r.exceptions
    FROM (SELECT owner_id, unnest(block_rules) AS r FROM owners)
),
pairs AS (
    SELECT o.owner_id, o.block_mode, u.offer_id, u.sku_id, u.maker_id, u.supplier_id FROM owners o, usable u
),
governed AS (
    SELECT p.*,
        coalesce(
            (SELECT r.rule_id FROM rules r WHERE r.owner_id = p.owner_id AND r.sku_id = p.sku_id ORDER BY r.rule_id LIMIT 1),
            (SELECT r.rule_id FROM rules r WHERE r.owner_id = p.owner_id AND r.maker_id = p.maker_id ORDER BY r.rule_id LIMIT 1)
        ) AS rule_id
    FROM pairs p
)
SELECT g.owner_id, g.offer_id,
    coalesce(
        CASE WHEN g.block_mode = 'deny' THEN (r.rule_id IS NOT NULL AND r.disabled IS NOT TRUE)
             WHEN g.block_mode = 'allow' THEN NOT (r.rule_id IS NOT NULL AND r.disabled IS NOT TRUE)
             ELSE false END
        AND NOT coalesce(list_bool_or(list_transform(coalesce(r.exceptions, []),
                 lambda e: e.supplier_id = g.supplier_id AND e.disabled IS NOT TRUE)), false),
        false) AS blocked
FROM governed g
LEFT JOIN rules r ON r.owner_id = g.owner_id AND r.rule_id = g.rule_id
