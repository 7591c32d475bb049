SELECT invoices.*
FROM invoices JOIN customers USING (customer_id)
WHERE lower(strip_accents(rtrim(first_name, ' '))) = 'nirelia'
  AND lower(strip_accents(rtrim(last_name, ' '))) = 'ostravin'
