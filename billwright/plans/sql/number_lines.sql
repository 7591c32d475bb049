SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY product_id)::INT AS line_no,
       product_id, quantity
FROM {{consolidate_items}}
