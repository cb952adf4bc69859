-- The latest row per offer, supplier name trimmed, with a usability flag.
SELECT offer_id, price_list_id, sku_id, supplier_id, trim(supplier_name, E' \t\n\r') AS supplier_name, price, offer_stock,
       min_qty, pack, expiry, discounted, loaded_at,
       (price IS NOT NULL AND offer_stock IS NOT NULL AND min_qty IS NOT NULL AND pack IS NOT NULL
        AND pack > 0 AND min_qty > 0 AND price > 0 AND expiry IS NOT NULL) AS usable
FROM offers
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY loaded_at DESC) = 1
