-- Each readable staged row with its values and its key as text; null if a part of it is unusable.
SELECT *,
       CASE target_table
           WHEN 'phones' THEN given['customer_id'] || '/' || given['area_code'] || '/'
               || lower(strip_accents(rtrim(given['phone_number'], ' ')))
           WHEN 'invoice_lines' THEN given['invoice_id'] || '/' || given['line_no']
           ELSE given[target_table[:-2] || '_id']
       END AS key
FROM (
    SELECT target_table, row_id, map(list(column_name), list(value)) AS given
    FROM {{staged_values}}
    GROUP BY ALL
)
