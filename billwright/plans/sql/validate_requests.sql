WITH per_product AS (
    SELECT request_id, product_id, bool_or(missing_field) AS missing_field,
           TRY_CAST(sum(quantity) AS DECIMAL(10, 2)) AS quantity
    FROM {{parse_items}}
    GROUP BY request_id, product_id
), per_request AS (
    SELECT request_id,
           bool_or(missing_field OR product_id IS NULL OR quantity IS NULL) AS has_invalid_item,
           min(quantity) AS least_quantity,
           bool_or(price IS NULL) AS has_unknown_product
    FROM per_product LEFT JOIN products USING (product_id)
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN items_json IS NULL OR json(basket)::VARCHAR IN ('[]', '{}') THEN 'EMPTY_BASKET'
            WHEN basket IS NULL THEN 'MALFORMED_JSON'
            WHEN active IS NOT TRUE THEN 'INVALID_CUSTOMER'
            WHEN json_type(basket) != 'ARRAY' THEN 'NO_VALID_ITEMS'
            WHEN has_invalid_item THEN 'INVALID_ITEM'
            WHEN least_quantity <= 0 THEN 'NON_POSITIVE_QUANTITY'
            WHEN has_unknown_product THEN 'UNKNOWN_PRODUCT'
            ELSE 'VALID' END AS status
FROM {{baskets}}
LEFT JOIN customers USING (customer_id)
LEFT JOIN per_request USING (request_id)
