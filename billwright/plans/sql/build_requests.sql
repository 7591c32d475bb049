SELECT invoice_id AS request_id, customer_id, invoice_date,
       concat('[', string_agg(
           '{"product_id":' || product_id || ',"quantity":' || quantity || '}', ',' ORDER BY line_no
       ), ']') AS items_json
FROM invoices LEFT JOIN invoice_lines USING (invoice_id)
GROUP BY ALL
