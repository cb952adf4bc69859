-- Lowest usable price per price list and product, with supplier and offer counts.
WITH latest AS (
    SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY loaded_at DESC) = 1
)
SELECT price_list_id, drug_id, form_id, min(price) AS min_price,
       count(DISTINCT supplier_id) AS suppliers, count(DISTINCT offer_id) AS offers
FROM latest
WHERE price IS NOT NULL AND offer_stock IS NOT NULL AND min_qty IS NOT NULL AND pack IS NOT NULL
  AND pack > 0 AND min_qty > 0 AND price > 0 AND expiry IS NOT NULL
GROUP BY price_list_id, drug_id, form_id
