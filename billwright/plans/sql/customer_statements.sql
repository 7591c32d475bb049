SELECT invoice_id, customer_id, invoice_date, gross_total,
       row_number() OVER account AS entry_no,
       (sum(gross_total) OVER account)::DECIMAL(22, 2) AS running_total,
       (invoice_date - lag(invoice_date) OVER account)::INT AS days_since_previous
FROM invoices
WINDOW account AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id)
