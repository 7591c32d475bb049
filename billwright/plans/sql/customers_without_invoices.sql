SELECT * FROM customers ANTI JOIN invoices USING (customer_id)
