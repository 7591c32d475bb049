SELECT * FROM customer_docs c ANTI JOIN invoice_docs d ON d.customer.customer_id = c.customer_id
