SELECT row_id, target_table, coalesce(column_name, '*') AS column_name,
       CASE WHEN kind IS NULL THEN 'UNREADABLE'
            WHEN value IS NULL AND json_kind != 'NULL' THEN 'BAD_TYPE'
            WHEN value IS NULL AND NOT is_nullable THEN 'NOT_NULL'
            WHEN kind = 'text' AND length(value) > size THEN 'TOO_LONG' END AS rule
FROM (SELECT DISTINCT row_id, target_table FROM staged_rows)
LEFT JOIN {{staged_values}} USING (row_id, target_table)
WHERE rule IS NOT NULL
