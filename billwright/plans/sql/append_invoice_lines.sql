SELECT * FROM invoice_lines
UNION ALL
SELECT invoice_id, line_no, quantity, product_id, unit_price, discount_pct,
       subtotal::DECIMAL(12, 2)
FROM {{create_invoices}} JOIN {{price_lines}} USING (request_id)
WHERE status = 'CREATED'
