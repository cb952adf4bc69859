-- Enabled lots with stock whose effective expiry is on or before 180 days after 2024-01-15.
SELECT l.lot_id, l.branch_id, l.sku_id, l.qty, coalesce(l.expiry, f.expiry) AS expiry,
       CAST(date_diff('day', DATE '2024-01-15', coalesce(l.expiry, f.expiry)) AS INTEGER) AS days_left
FROM lots l
LEFT JOIN lots f ON f.lot_id = l.first_lot_id AND l.first_lot_id <> l.lot_id
WHERE l.disabled IS NOT TRUE AND l.qty > 0.001
  AND coalesce(l.expiry, f.expiry) <= DATE '2024-01-15' + INTERVAL 180 DAY
