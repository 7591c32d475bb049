WITH faults AS (
    SELECT row_id, min(fault) AS fault
    FROM (
        SELECT row_id, if(rule = 'UNREADABLE', rule, 'BAD_COLUMN') AS fault FROM {{check_columns}}
        UNION ALL
        SELECT row_id, 'BAD_VALUE' FROM {{check_domains}}
    )
    GROUP BY row_id
), sound AS (
    SELECT * FROM {{staged_keys}} ANTI JOIN faults USING (row_id)
), stored AS (
    SELECT * FROM {{stored_keys}}
), known AS (
    SELECT * FROM stored UNION ALL SELECT target_table, key FROM sound
), with_customer AS (
    SELECT * FROM sound
    WHERE given['customer_id'] IN (SELECT key FROM known WHERE target_table = 'customers')
), with_parents AS (
    SELECT * FROM sound WHERE target_table = 'products'
    UNION ALL
    SELECT * FROM with_customer
    UNION ALL
    SELECT * FROM sound
    WHERE given['product_id'] IN (SELECT key FROM known WHERE target_table = 'products')
      AND given['invoice_id'] IN (
          SELECT key FROM stored WHERE target_table = 'invoices'
          UNION SELECT key FROM with_customer WHERE target_table = 'invoices'
      )
), holders AS (
    SELECT target_table, key, min(row_id) AS holder FROM with_parents GROUP BY ALL
)
SELECT row_id, target_table,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN is_stored OR holder < row_id THEN 'DUPLICATE_KEY'
            WHEN holder = row_id THEN 'LOADED'
            ELSE 'ORPHAN' END AS status
FROM (SELECT DISTINCT row_id, target_table FROM staged_rows)
LEFT JOIN faults USING (row_id)
LEFT JOIN sound USING (row_id, target_table)
LEFT JOIN (SELECT *, true AS is_stored FROM stored) USING (target_table, key)
LEFT JOIN holders USING (target_table, key)
