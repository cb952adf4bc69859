-- First page of 200 products, sorted by name, whose SKU names contain "ka", with the total count.
WITH m AS (
    SELECT drug_id, form_id, min(trim(drug_name)) AS drug_name
    FROM skus GROUP BY drug_id, form_id
    HAVING bool_or(contains(lower(drug_name), 'ka'))
)
SELECT drug_id, form_id, drug_name, (SELECT count(*) FROM m) AS total
FROM m ORDER BY drug_name, drug_id, form_id LIMIT 200 OFFSET 0
