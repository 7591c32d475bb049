-- Bills the requests in the order that the enclosing statement's `turns` give them.
WITH screened AS (
    SELECT * FROM turns JOIN {{validate_requests}} USING (request_id)
), queue AS (
    SELECT * EXCLUDE (status), NOT too_large AS takes_stock
    FROM screened JOIN {{total_invoices}} USING (request_id)
    WHERE status = 'VALID'
), decided AS (
    SELECT *,
           CASE WHEN short_product_id IS NOT NULL THEN 'INSUFFICIENT_STOCK'
                WHEN too_large THEN 'AMOUNT_OVERFLOW'
                ELSE 'CREATED' END AS decision
    FROM {{served_queue}}
), created AS (
    SELECT request_id,
           (SELECT coalesce(max(invoice_id), 0) FROM invoices)
               + row_number() OVER (ORDER BY turn) AS invoice_id,
           (requested_at AT TIME ZONE 'UTC')::DATE AS invoice_date,
           net_total::DECIMAL(12, 2) AS net_total, vat::DECIMAL(12, 2) AS vat,
           gross_total::DECIMAL(12, 2) AS gross_total, customer_id
    FROM decided
    WHERE decision = 'CREATED'
)
SELECT request_id, coalesce(decision, status) AS status, created.* EXCLUDE (request_id)
FROM screened LEFT JOIN decided USING (request_id) LEFT JOIN created USING (request_id)
