SELECT 'invoices_by_date' AS view_name, count(*) AS row_count FROM invoices
UNION ALL
SELECT 'uninvoiced_products', count(*) FROM products ANTI JOIN invoice_lines USING (product_id)
UNION ALL
SELECT 'doc_invoices_by_date', count(*) FROM invoice_docs
UNION ALL
SELECT 'doc_uninvoiced_products', count(*)
FROM product_docs p
ANTI JOIN (SELECT unnest(items) AS item FROM invoice_docs) ON item.product_id = p.product_id
