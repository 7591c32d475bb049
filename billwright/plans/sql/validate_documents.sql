WITH rules (owner, field, kind) AS (
    VALUES ('create_customer', 'customer_id', 'bigint'),
           ('create_customer', 'first_name', 'VARCHAR'),
           ('create_customer', 'last_name', 'VARCHAR'),
           ('create_customer', 'address', 'optional text'),
           ('create_customer', 'active', 'BOOLEAN'),
           ('create_customer', 'phones', 'ARRAY'),
           ('phone', 'area_code', 'int'),
           ('phone', 'phone_number', 'VARCHAR'),
           ('phone', 'phone_type', 'optional text'),
           ('create_product', 'product_id', 'bigint'),
           ('create_product', 'brand', 'VARCHAR'),
           ('create_product', 'product_name', 'VARCHAR'),
           ('create_product', 'description', 'optional text'),
           ('create_product', 'price', 'price'),
           ('create_product', 'stock', 'int'),
           ('create_invoice', 'invoice_id', 'bigint'),
           ('create_invoice', 'invoice_date', 'timestamp'),
           ('create_invoice', 'customer', 'OBJECT'),
           ('create_invoice', 'items', 'ARRAY'),
           ('create_invoice', 'net_total', 'amount'),
           ('create_invoice', 'vat', 'amount'),
           ('create_invoice', 'gross_total', 'amount')
), calls AS (
    SELECT DISTINCT request_id, call_name, parsed
    FROM doc_requests LEFT JOIN {{valid_json}} ON text = doc_json
    WHERE call_name IN ('create_customer', 'create_product', 'create_invoice')
), objects AS (
    SELECT request_id, call_name, call_name AS owner, NULL AS path, parsed FROM calls
    UNION ALL
    SELECT request_id, call_name, 'phone',
           'phones.' || generate_subscripts(json_extract(parsed, '$.phones[*]'), 1) - 1,
           unnest(json_extract(parsed, '$.phones[*]'))
    FROM calls
    WHERE call_name = 'create_customer'
), members AS (
    SELECT *, json_type(parsed, '$.' || field) AS json_kind,
           json_extract_string(parsed, '$.' || field) AS raw
    FROM objects JOIN rules USING (owner)
    WHERE json_type(parsed) = 'OBJECT'
)
SELECT request_id, call_name, coalesce(path, '*') AS field_path,
       if(path IS NULL, 'UNREADABLE', 'BAD_TYPE') AS rule
FROM objects
WHERE json_type(parsed) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT request_id, call_name, concat_ws('.', path, field),
       if(json_kind IS NULL, 'MISSING', 'BAD_TYPE')
FROM members
WHERE CASE kind
    WHEN 'optional text' THEN coalesce(json_kind, 'NULL') IN ('NULL', 'VARCHAR')
    WHEN 'int' THEN json_kind LIKE '%BIGINT' AND TRY_CAST(raw AS INT) IS NOT NULL
    WHEN 'bigint' THEN json_kind LIKE '%BIGINT' AND TRY_CAST(raw AS BIGINT) IS NOT NULL
    WHEN 'price' THEN json_kind != 'VARCHAR' AND TRY_CAST(raw AS DECIMAL(10, 2)) IS NOT NULL
    WHEN 'amount' THEN json_kind != 'VARCHAR' AND TRY_CAST(raw AS DECIMAL(12, 2)) IS NOT NULL
    WHEN 'timestamp' THEN TRY_CAST(raw AS TIMESTAMPTZ) IS NOT NULL AND regexp_full_match(
        raw, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
    )
    ELSE json_kind = kind
END IS NOT TRUE
