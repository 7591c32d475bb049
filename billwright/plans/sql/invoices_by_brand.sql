SELECT *
FROM invoices
WHERE invoice_id IN (
    SELECT invoice_id
    FROM invoice_lines JOIN products USING (product_id)
    WHERE lower(strip_accents(rtrim(brand, ' '))) = 'brivalto'
)
