WITH compared (invoice_id, line_no, column_name, stored_value, expected_value) AS (
    SELECT invoice_id, line_no, 'discount_pct', discount_pct,
           5 * ((quantity >= 5)::INT + (quantity >= 10)::INT)
    FROM invoice_lines
    UNION ALL
    SELECT invoice_id, line_no, 'subtotal', subtotal,
           round(quantity::DECIMAL(20, 2) * unit_price * (100 - discount_pct) * 0.01, 2)
    FROM invoice_lines
    UNION ALL
    SELECT invoice_id, NULL, 'net_total', net_total,
           (SELECT coalesce(sum(subtotal), 0) FROM invoice_lines l
            WHERE l.invoice_id = i.invoice_id)
    FROM invoices i
    UNION ALL
    SELECT invoice_id, NULL, 'vat', vat, round(net_total * 0.21, 2) FROM invoices
    UNION ALL
    SELECT invoice_id, NULL, 'gross_total', gross_total, net_total + vat FROM invoices
)
SELECT invoice_id, line_no, column_name, stored_value::DECIMAL(12, 2) AS stored_value,
       expected_value::DECIMAL(22, 2) AS expected_value
FROM compared
WHERE stored_value <> expected_value
