SELECT * FROM products ANTI JOIN invoice_lines USING (product_id)
