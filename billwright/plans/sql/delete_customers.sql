WITH decided AS (
    SELECT request_id,
           CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers)
                    THEN 'NOT_FOUND'
                WHEN customer_id IN (SELECT customer_id FROM invoices) THEN 'HAS_INVOICES'
                WHEN request_id = min(request_id) OVER (PARTITION BY customer_id) THEN 'DELETED'
                ELSE 'NOT_FOUND' END AS status,
           customer_id
    FROM (SELECT DISTINCT * FROM change_requests WHERE call_name = 'delete_customer')
)
SELECT *,
       (SELECT count(*) FROM phones p
        WHERE p.customer_id = d.customer_id AND status = 'DELETED') AS phones_deleted
FROM decided d
