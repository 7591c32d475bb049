-- One row per readable staged row and column of its table. `value` is the given text or the
-- default, and null unless it is of the column's type.
WITH rules (target_table, column_name, kind, size, is_nullable, fallback) AS (
    VALUES ('customers', 'customer_id', 'bigint', NULL, false, NULL),
           ('customers', 'first_name', 'text', 45, false, NULL),
           ('customers', 'last_name', 'text', 45, false, NULL),
           ('customers', 'address', 'text', 100, true, NULL),
           ('customers', 'active', 'int', NULL, false, '1'),
           ('phones', 'customer_id', 'bigint', NULL, false, NULL),
           ('phones', 'area_code', 'int', NULL, false, NULL),
           ('phones', 'phone_number', 'text', 20, false, NULL),
           ('phones', 'phone_type', 'text', 1, true, NULL),
           ('products', 'product_id', 'bigint', NULL, false, NULL),
           ('products', 'brand', 'text', 45, false, NULL),
           ('products', 'product_name', 'text', 45, false, NULL),
           ('products', 'description', 'text', 100, true, NULL),
           ('products', 'price', 'decimal', 10, false, NULL),
           ('products', 'stock', 'int', NULL, false, NULL),
           ('invoices', 'invoice_id', 'bigint', NULL, false, NULL),
           ('invoices', 'invoice_date', 'date', NULL, false, NULL),
           ('invoices', 'net_total', 'decimal', 12, false, '0'),
           ('invoices', 'vat', 'decimal', 12, false, '0'),
           ('invoices', 'gross_total', 'decimal', 12, false, '0'),
           ('invoices', 'customer_id', 'bigint', NULL, false, NULL),
           ('invoice_lines', 'invoice_id', 'bigint', NULL, false, NULL),
           ('invoice_lines', 'line_no', 'int', NULL, false, NULL),
           ('invoice_lines', 'quantity', 'decimal', 10, false, NULL),
           ('invoice_lines', 'product_id', 'bigint', NULL, false, NULL),
           ('invoice_lines', 'unit_price', 'decimal', 10, false, NULL),
           ('invoice_lines', 'discount_pct', 'decimal', 5, false, '0'),
           ('invoice_lines', 'subtotal', 'decimal', 12, false, NULL)
), given AS (
    SELECT row_id, rules.*,
           json_type(parsed, '$.' || column_name) AS json_kind,
           json_extract_string(parsed, '$.' || column_name) AS raw
    FROM (SELECT DISTINCT * FROM staged_rows)
    JOIN {{valid_json}} ON text = row_json
    JOIN rules USING (target_table)
    WHERE json_type(parsed) = 'OBJECT'
)
SELECT *,
       CASE WHEN json_kind IS NULL THEN fallback
            WHEN json_kind = 'VARCHAR' AND kind = 'text' THEN raw
            WHEN json_kind = 'VARCHAR' AND kind = 'date'
                THEN if(TRY_CAST(raw AS DATE)::VARCHAR = raw AND length(raw) = 10, raw, NULL)
            WHEN json_kind LIKE '%BIGINT' AND kind = 'int' THEN TRY_CAST(raw AS INT)::VARCHAR
            WHEN json_kind LIKE '%BIGINT' AND kind = 'bigint' THEN TRY_CAST(raw AS BIGINT)::VARCHAR
            WHEN json_kind != 'VARCHAR' AND kind = 'decimal'
                AND abs(TRY_CAST(raw AS DECIMAL(18, 2))) < 10 ** (size - 2)
                THEN TRY_CAST(raw AS DECIMAL(18, 2))::VARCHAR
       END AS value
FROM given
