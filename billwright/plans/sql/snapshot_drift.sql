SELECT p.product_id, item.brand AS sold_brand, item.product_name AS sold_name,
       p.brand AS current_brand, p.product_name AS current_name,
       count(DISTINCT invoice_id) AS invoice_count,
       min(invoice_date AT TIME ZONE 'UTC')::DATE AS first_sold,
       max(invoice_date AT TIME ZONE 'UTC')::DATE AS last_sold
FROM (SELECT invoice_id, invoice_date, unnest(items) AS item FROM invoice_docs)
JOIN products p ON p.product_id = item.product_id
WHERE item.brand IS DISTINCT FROM p.brand OR item.product_name IS DISTINCT FROM p.product_name
GROUP BY ALL
