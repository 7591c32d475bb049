SELECT customer.customer_id, customer.first_name, customer.last_name
FROM invoice_docs
QUALIFY row_number() OVER (PARTITION BY customer.customer_id ORDER BY invoice_id) = 1
