SELECT DISTINCT item.brand, invoice_date, invoice_id
FROM (SELECT invoice_date, invoice_id, unnest(items) AS item FROM invoice_docs)
WHERE item.brand IS NOT NULL
