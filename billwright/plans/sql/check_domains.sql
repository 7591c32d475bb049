SELECT row_id, target_table, column_name
FROM (SELECT *, TRY_CAST(value AS DECIMAL(18, 2)) AS number FROM {{staged_values}})
WHERE CASE column_name
    WHEN 'active' THEN number NOT IN (0, 1)
    WHEN 'phone_type' THEN lower(strip_accents(rtrim(value, ' '))) NOT IN ('m', 'f', 't', 'o')
    WHEN 'quantity' THEN number <= 0
    WHEN 'discount_pct' THEN number NOT BETWEEN 0 AND 100
    ELSE column_name IN ('price', 'stock', 'subtotal') AND number < 0
END
