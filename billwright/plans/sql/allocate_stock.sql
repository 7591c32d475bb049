WITH queue AS (
    SELECT request_id, request_id AS turn, true AS takes_stock
    FROM {{validate_requests}}
    WHERE status = 'VALID'
)
SELECT request_id, short_product_id IS NULL AS accepted, short_product_id FROM {{served_queue}}
