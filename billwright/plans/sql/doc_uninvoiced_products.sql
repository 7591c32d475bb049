SELECT *
FROM product_docs p
ANTI JOIN (SELECT unnest(items) AS item FROM invoice_docs) ON item.product_id = p.product_id
