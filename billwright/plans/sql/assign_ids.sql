SELECT request_id, row_number() OVER (ORDER BY request_id) AS ticket_no
FROM (SELECT DISTINCT request_id FROM invoice_requests)
