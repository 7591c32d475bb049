-- The keys of all stored rows and documents, spelled like those of staged rows.
SELECT 'phones' AS target_table,
       concat_ws('/', customer_id, area_code, lower(strip_accents(rtrim(phone_number, ' ')))) AS key
FROM phones
UNION SELECT 'invoice_lines', concat_ws('/', invoice_id, line_no) FROM invoice_lines
UNION SELECT 'customers', customer_id::VARCHAR FROM customers
UNION SELECT 'products', product_id::VARCHAR FROM products
UNION SELECT 'invoices', invoice_id::VARCHAR FROM invoices
UNION SELECT 'customer_docs', customer_id::VARCHAR FROM customer_docs
UNION SELECT 'product_docs', product_id::VARCHAR FROM product_docs
UNION SELECT 'invoice_docs', invoice_id::VARCHAR FROM invoice_docs
