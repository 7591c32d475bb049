WITH lines AS (
    SELECT invoice_id, line_no, product_id, quantity, unit_price, discount_pct, subtotal
    FROM invoice_lines
), embedded AS (
    SELECT invoice_id, item.line_no, item.product_id, item.quantity, item.unit_price,
           item.discount_pct, item.subtotal
    FROM (SELECT invoice_id, unnest(items) AS item FROM invoice_docs)
), unmatched AS (
    (FROM lines EXCEPT ALL FROM embedded) UNION ALL (FROM embedded EXCEPT ALL FROM lines)
), compared AS (
    SELECT invoice_id, unnest([
        CASE WHEN i.invoice_date <> (d.invoice_date AT TIME ZONE 'UTC')::DATE THEN 'DATE' END,
        CASE WHEN i.customer_id IS DISTINCT FROM d.customer.customer_id THEN 'CUSTOMER' END,
        CASE WHEN (i.net_total, i.vat, i.gross_total) <> (d.net_total, d.vat, d.gross_total)
            THEN 'TOTALS' END,
        CASE WHEN invoice_id IN (SELECT invoice_id FROM unmatched) THEN 'LINES' END
    ]) AS difference
    FROM invoices i JOIN invoice_docs d USING (invoice_id)
)
SELECT * FROM compared WHERE difference IS NOT NULL
UNION ALL
SELECT invoice_id, 'ONLY_IN_TABLES' FROM invoices ANTI JOIN invoice_docs USING (invoice_id)
UNION ALL
SELECT invoice_id, 'ONLY_IN_DOCUMENTS' FROM invoice_docs ANTI JOIN invoices USING (invoice_id)
