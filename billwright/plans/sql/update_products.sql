WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN length(brand) > 45 OR length(product_name) > 45 OR length(description) > 100
                    THEN 'TOO_LONG'
                WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
                    THEN 'NOT_FOUND'
                WHEN price < 0 OR stock < 0 THEN 'BAD_VALUE'
                ELSE 'UPDATED' END AS status
    FROM change_requests
    WHERE call_name = 'update_product'
), updated AS (
    SELECT request_id,
           coalesce(last_value(c.brand IGNORE NULLS) OVER so_far, s.brand) AS brand,
           coalesce(last_value(c.product_name IGNORE NULLS) OVER so_far, s.product_name)
               AS product_name,
           coalesce(last_value(c.description IGNORE NULLS) OVER so_far, s.description)
               AS description,
           coalesce(last_value(c.price IGNORE NULLS) OVER so_far, s.price) AS price,
           coalesce(last_value(c.stock IGNORE NULLS) OVER so_far, s.stock) AS stock
    FROM calls c JOIN products s USING (product_id)
    WHERE status = 'UPDATED'
    WINDOW so_far AS (PARTITION BY product_id ORDER BY request_id)
)
SELECT *
FROM (SELECT request_id, status, product_id FROM calls) LEFT JOIN updated USING (request_id)
