SELECT request_id, product_id,
       TRY_CAST(sum(quantity) AS DECIMAL(10, 2)) AS quantity, count(*) AS item_count
FROM {{parse_items}}
WHERE product_id IS NOT NULL
GROUP BY request_id, product_id
