SELECT *, row_number() OVER (ORDER BY invoice_date, invoice_id) AS row_no
FROM invoices
ORDER BY row_no
