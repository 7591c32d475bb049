SELECT item.product_id, item.brand, item.product_name
FROM (SELECT invoice_id, unnest(items) AS item FROM invoice_docs)
QUALIFY row_number() OVER (
    PARTITION BY item.product_id
    ORDER BY invoice_id, item.brand NULLS FIRST, item.product_name NULLS FIRST
) = 1
