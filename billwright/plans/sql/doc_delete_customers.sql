SELECT request_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM customer_docs)
                 AND request_id = min(request_id) OVER (PARTITION BY customer_id) THEN 'DELETED'
            ELSE 'NOT_FOUND' END AS status,
       customer_id
FROM (SELECT DISTINCT * FROM doc_requests WHERE call_name = 'delete_customer')
