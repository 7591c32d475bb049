SELECT phones.*
FROM phones JOIN customers USING (customer_id)
WHERE lower(strip_accents(rtrim(first_name, ' '))) = 'velumar'
  AND lower(strip_accents(rtrim(last_name, ' '))) = 'dorquez'
