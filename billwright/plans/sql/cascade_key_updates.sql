-- `occupants` maps each id that a call has changed to the stored id of the row that is there now.
WITH RECURSIVE stored (call_name, id) AS (
    SELECT 'rekey_customer', customer_id FROM customers
    UNION ALL SELECT 'rekey_product', product_id FROM products
    UNION ALL SELECT 'rekey_invoice', invoice_id FROM invoices
), children (call_name, id) AS (
    SELECT 'rekey_customer', customer_id FROM phones
    UNION ALL SELECT 'rekey_customer', customer_id FROM invoices
    UNION ALL SELECT 'rekey_product', product_id FROM invoice_lines
    UNION ALL SELECT 'rekey_invoice', invoice_id FROM invoice_lines
), calls AS (
    SELECT DISTINCT request_id, call_name,
           list_position(['rekey_customer', 'rekey_product', 'rekey_invoice'], call_name) AS kind,
           [customer_id, product_id, invoice_id][kind] AS old_id,
           [new_customer_id, new_product_id, new_invoice_id][kind] AS new_id
    FROM change_requests
    WHERE kind IS NOT NULL
), moves AS MATERIALIZED (
    SELECT calls.*, row_number() OVER (ORDER BY request_id) AS step,
           concat(kind, '/', old_id) AS old_key, concat(kind, '/', new_id) AS new_key,
           at_old.id AS stored_at_old, at_new.id AS stored_at_new
    FROM calls
    LEFT JOIN stored at_old ON at_old.call_name = calls.call_name AND at_old.id = old_id
    LEFT JOIN stored at_new ON at_new.call_name = calls.call_name AND at_new.id = new_id
), replayed (step, mover, blocker, status, occupants) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::VARCHAR, MAP()::MAP(VARCHAR, BIGINT)
    UNION ALL
    SELECT moves.step,
           if(map_contains(occupants, old_key), occupants[old_key], stored_at_old) AS moving,
           if(map_contains(occupants, new_key), occupants[new_key], stored_at_new) AS blocking,
           CASE WHEN moving IS NULL THEN 'NOT_FOUND'
                WHEN new_id IS NULL THEN 'MISSING_VALUE'
                WHEN blocking != moving THEN 'KEY_IN_USE'
                ELSE 'REKEYED' END AS outcome,
           CASE WHEN outcome = 'REKEYED'
                THEN map_concat(occupants, MAP {old_key: NULL::BIGINT}, MAP {new_key: moving})
                ELSE occupants END
    FROM replayed JOIN moves ON moves.step = replayed.step + 1
)
SELECT request_id, call_name, old_id, new_id, status,
       if(status = 'REKEYED', mover, NULL) AS stored_id,
       CASE WHEN status = 'REKEYED' THEN (
           SELECT count(*) FROM children WHERE children.call_name = moves.call_name AND id = mover
       ) END AS child_rows
FROM moves JOIN replayed USING (step)
