WITH versions AS (
    SELECT * FROM products
    UNION ALL BY NAME
    SELECT * EXCLUDE (status) FROM {{create_products}} WHERE status = 'CREATED'
), updates AS (
    SELECT DISTINCT calls.*, true AS is_update
    FROM change_requests calls JOIN versions USING (product_id)
    WHERE call_name = 'update_product'
      AND (calls.request_id < versions.request_id
           OR length(calls.brand) > 45 OR length(calls.product_name) > 45
           OR length(calls.description) > 100 OR calls.price < 0 OR calls.stock < 0) IS NOT TRUE
)
SELECT product_id,
       any_value(brand ORDER BY request_id DESC NULLS LAST) AS brand,
       any_value(product_name ORDER BY request_id DESC NULLS LAST) AS product_name,
       any_value(description ORDER BY request_id DESC NULLS LAST) AS description,
       any_value(price ORDER BY request_id DESC NULLS LAST) AS price,
       any_value(stock ORDER BY request_id DESC NULLS LAST) AS stock,
       count(is_update) AS applied_updates
FROM (SELECT * FROM versions UNION ALL BY NAME SELECT * FROM updates)
GROUP BY product_id
