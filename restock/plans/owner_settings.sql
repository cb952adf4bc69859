-- Each customer with its owner and the owner's block-list mode.
SELECT c.party_id AS customer_id, c.owner_id, o.block_mode
FROM parties c
LEFT JOIN parties o ON o.party_id = c.owner_id
WHERE c.kind = 'customer'
