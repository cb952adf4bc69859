-- Each lot's effective expiry: its own, else its first receipt's, else none.
SELECT l.lot_id,
       coalesce(l.expiry, f.expiry) AS expiry,
       CASE WHEN l.expiry IS NOT NULL THEN 'own' WHEN f.expiry IS NOT NULL THEN 'first_receipt' ELSE 'none' END
           AS expiry_source
FROM lots l
LEFT JOIN lots f ON f.lot_id = l.first_lot_id AND l.first_lot_id <> l.lot_id
