-- Per owner and product: whether any maker is in use, and the last change time.
SELECT owner_id, drug_id, form_id, coalesce(bool_or(in_use), false) AS any_in_use, max(changed_at) AS last_changed
FROM maker_priorities GROUP BY owner_id, drug_id, form_id
