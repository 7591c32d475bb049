SELECT *, (SELECT count(*) FROM invoices i WHERE i.customer_id = c.customer_id) AS invoice_count
FROM customers c
