WITH embedded AS (
    SELECT invoice_id,
           list(struct_pack(
               line_no, product_id, brand, product_name,
               quantity, unit_price, discount_pct, subtotal
           ) ORDER BY line_no) AS found
    FROM invoice_lines LEFT JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT invoice_id, invoice_date::TIMESTAMP AT TIME ZONE 'UTC' AS invoice_date,
       struct_pack(customer_id, first_name, last_name) AS customer, coalesce(found, []) AS items,
       net_total, vat, gross_total
FROM invoices
LEFT JOIN customers USING (customer_id)
LEFT JOIN embedded USING (invoice_id)
WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice_docs)
