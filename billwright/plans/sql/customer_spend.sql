SELECT customer_id, first_name, last_name,
       (SELECT coalesce(sum(gross_total), 0)::DECIMAL(22, 2)
        FROM invoices i WHERE i.customer_id = c.customer_id) AS total_spent
FROM customers c
