WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer.customer_id ORDER BY invoice_id) AS place
    FROM invoice_docs
), paged AS (
    SELECT customer.customer_id, (place - 1) // 100 + 1 AS page_no,
           list(struct_pack(invoice_id, invoice_date, gross_total) ORDER BY invoice_id) AS found
    FROM placed
    GROUP BY ALL
)
SELECT customer_id, first_name, last_name,
       coalesce(page_no, 1) AS page_no, coalesce(found, []) AS invoices
FROM customer_docs LEFT JOIN paged USING (customer_id)
