WITH accepted AS (
    SELECT *
    FROM change_requests
    WHERE call_name = 'update_product'
      AND (length(brand) > 45 OR length(product_name) > 45 OR length(description) > 100
           OR price < 0 OR stock < 0) IS NOT TRUE
)
SELECT product_id,
       coalesce(arg_max(c.brand, request_id), any_value(p.brand)) AS brand,
       coalesce(arg_max(c.product_name, request_id), any_value(p.product_name)) AS product_name,
       coalesce(arg_max(c.description, request_id), any_value(p.description)) AS description,
       coalesce(arg_max(c.price, request_id), any_value(p.price)) AS price,
       coalesce(arg_max(c.stock, request_id), any_value(p.stock)) AS stock,
       max(request_id) AS last_request_id
FROM products p LEFT JOIN accepted c USING (product_id)
GROUP BY product_id
