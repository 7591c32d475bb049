SELECT row_id, target_table, column_name, json_kind IS NULL AS defaulted,
       value::DECIMAL(12, 2) AS column_value
FROM {{staged_values}}
WHERE fallback IS NOT NULL
