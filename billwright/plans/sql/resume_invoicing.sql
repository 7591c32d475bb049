WITH turns AS (
    SELECT DISTINCT request_id, requested_at, customer_id,
           if(requested_at < TIMESTAMPTZ '2026-02-15 00:00:00+00', 1, 2) AS run_no,
           [run_no, request_id] AS turn
    FROM invoice_requests
)
SELECT request_id, run_no, status, invoice_id, gross_total
FROM turns JOIN {{billed_turns}} USING (request_id)
