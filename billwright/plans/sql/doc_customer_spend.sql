SELECT customer.customer_id, customer.first_name, customer.last_name,
       sum(gross_total)::DECIMAL(22, 2) AS total_spent
FROM invoice_docs
GROUP BY ALL
