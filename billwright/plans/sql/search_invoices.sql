WITH headers AS (
    SELECT 'TABLES' AS store_name, invoice_id, invoice_date AS invoice_day, customer_id,
           gross_total, invoice_id IN (SELECT invoice_id FROM {{invoices_by_brand}}) AS has_brand
    FROM invoices
    UNION ALL
    SELECT 'DOCUMENTS', invoice_id, invoice_date::DATE, customer.customer_id, gross_total,
           invoice_id IN (SELECT invoice_id FROM {{doc_invoices_by_brand}})
    FROM invoice_docs
), searched AS (
    SELECT *, unnest([
        CASE WHEN in_period THEN 'PERIOD' END, CASE WHEN customer_id = 2 THEN 'CUSTOMER' END,
        CASE WHEN has_brand THEN 'BRAND' END,
        CASE WHEN has_brand AND in_period THEN 'BRAND_IN_PERIOD' END]) AS search_name
    FROM (SELECT *, invoice_day BETWEEN '2025-02-15' AND '2025-05-14' AS in_period FROM headers)
)
SELECT store_name, search_name, invoice_id, invoice_day, customer_id, gross_total
FROM searched WHERE search_name IS NOT NULL
