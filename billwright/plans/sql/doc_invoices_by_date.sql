SELECT *, row_number() OVER (ORDER BY invoice_date, invoice_id) AS row_no
FROM invoice_docs
ORDER BY row_no
