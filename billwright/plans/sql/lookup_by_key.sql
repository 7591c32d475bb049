SELECT k.product_id, p.product_id IS NOT NULL AS is_found, p.* EXCLUDE (product_id)
FROM (SELECT DISTINCT product_id FROM change_requests WHERE product_id IS NOT NULL) k
LEFT JOIN products p ON p.product_id = k.product_id
