WITH nested AS (
    SELECT customer.customer_id,
           list(struct_pack(invoice_id, invoice_date, gross_total) ORDER BY invoice_id) AS found
    FROM invoice_docs
    GROUP BY ALL
)
SELECT customer_id, first_name, last_name, coalesce(found, []) AS invoices
FROM customer_docs LEFT JOIN nested USING (customer_id)
