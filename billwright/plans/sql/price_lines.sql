SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY product_id)::INT AS line_no,
       product_id, quantity, price AS unit_price,
       (CASE WHEN quantity >= 10 THEN 10 WHEN quantity >= 5 THEN 5 ELSE 0 END)::DECIMAL(5, 2)
           AS discount_pct,
       round(quantity::DECIMAL(20, 2) * price * (100 - discount_pct) * 0.01, 2)::DECIMAL(20, 2)
           AS subtotal
FROM {{consolidate_items}} JOIN products USING (product_id)
WHERE quantity > 0
