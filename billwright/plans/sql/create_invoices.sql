WITH turns AS (
    SELECT DISTINCT request_id, requested_at, customer_id, request_id AS turn FROM invoice_requests
)
SELECT * FROM {{billed_turns}}
