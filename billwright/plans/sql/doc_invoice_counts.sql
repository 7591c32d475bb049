SELECT *,
       (SELECT count(*) FROM invoice_docs d
        WHERE d.customer.customer_id = c.customer_id) AS invoice_count
FROM customer_docs c
