SELECT * FROM customers SEMI JOIN invoices USING (customer_id)
