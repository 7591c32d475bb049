WITH in_tables AS (
    SELECT customer_id, sum(gross_total) AS spend,
           sum(gross_total) FILTER (invoice_id NOT IN (SELECT invoice_id FROM invoice_docs))
               AS missing
    FROM invoices
    GROUP BY customer_id
), in_documents AS (
    SELECT customer.customer_id, sum(gross_total) AS spend,
           count(DISTINCT (customer.first_name, customer.last_name)) AS variants
    FROM invoice_docs
    GROUP BY ALL
)
SELECT coalesce(t.customer_id, d.customer_id) AS customer_id,
       coalesce(t.spend, 0)::DECIMAL(22, 2) AS table_spend,
       coalesce(d.spend, 0)::DECIMAL(22, 2) AS doc_spend,
       coalesce(missing, 0)::DECIMAL(22, 2) AS unpublished,
       (table_spend - doc_spend - unpublished)::DECIMAL(22, 2) AS unexplained,
       coalesce(variants, 0) AS name_variants
FROM in_tables t FULL JOIN in_documents d ON t.customer_id IS NOT DISTINCT FROM d.customer_id
