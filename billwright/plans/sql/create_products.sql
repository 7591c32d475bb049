WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN length(brand) > 45 OR length(product_name) > 45 OR length(description) > 100
                    THEN 'TOO_LONG'
                WHEN brand IS NULL OR product_name IS NULL OR price IS NULL OR stock IS NULL
                    THEN 'MISSING_VALUE'
                WHEN price < 0 OR stock < 0 THEN 'BAD_VALUE'
                ELSE 'CREATED' END AS status
    FROM change_requests
    WHERE call_name = 'create_product'
), created AS (
    SELECT request_id,
           (SELECT coalesce(max(product_id), 0) FROM products)
               + row_number() OVER (ORDER BY request_id) AS product_id,
           brand, product_name, description, price, stock
    FROM calls
    WHERE status = 'CREATED'
)
SELECT * FROM (SELECT request_id, status FROM calls) LEFT JOIN created USING (request_id)
