SELECT customer_id, first_name, last_name, count(invoice_id) AS invoice_count,
       coalesce(sum(gross_total), 0)::DECIMAL(22, 2) AS total_spent,
       max(invoice_date) AS last_invoice_date
FROM customers LEFT JOIN invoices USING (customer_id)
GROUP BY ALL
