WITH calls AS (
    SELECT request_id, call_name, product_id AS target_id,
           product_id IN (SELECT product_id FROM products) AS is_stored,
           (SELECT count(*) FROM invoice_lines l WHERE l.product_id = c.product_id) AS lines
    FROM change_requests c WHERE call_name = 'delete_product'
    UNION
    SELECT request_id, call_name, invoice_id,
           invoice_id IN (SELECT invoice_id FROM invoices),
           (SELECT count(*) FROM invoice_lines l WHERE l.invoice_id = c.invoice_id)
    FROM change_requests c WHERE call_name = 'delete_invoice'
)
SELECT request_id, call_name, target_id,
       CASE WHEN is_stored AND lines > 0 THEN 'REFERENCED'
            WHEN is_stored AND request_id = min(request_id) OVER (PARTITION BY call_name, target_id)
                THEN 'DELETED'
            ELSE 'NOT_FOUND' END AS status,
       if(is_stored, lines, 0) AS blocking_lines
FROM calls
