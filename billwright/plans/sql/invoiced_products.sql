SELECT * FROM products SEMI JOIN invoice_lines USING (product_id)
