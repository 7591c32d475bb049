WITH ids AS (
    SELECT row_id, target_table, column_name, TRY_CAST(value AS BIGINT) AS missing_id,
           target_table = replace(column_name, '_id', 's') AS is_own
    FROM {{staged_values}}
    WHERE kind = 'bigint' AND value IS NOT NULL
), parents AS (
    SELECT column_name, missing_id FROM ids WHERE is_own
    UNION ALL SELECT 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'product_id', product_id FROM products
    UNION ALL SELECT 'invoice_id', invoice_id FROM invoices
)
SELECT * EXCLUDE (is_own) FROM ids ANTI JOIN parents USING (column_name, missing_id)
WHERE NOT is_own
