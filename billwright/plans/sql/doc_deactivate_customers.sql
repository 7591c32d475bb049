SELECT request_id,
       CASE WHEN active IS NULL THEN 'NOT_FOUND'
            WHEN active AND request_id = min(request_id) OVER (PARTITION BY customer_id)
                THEN 'MODIFIED'
            ELSE 'UNCHANGED' END AS status,
       customer_id
FROM (SELECT DISTINCT * FROM doc_requests WHERE call_name = 'deactivate_customer')
LEFT JOIN customer_docs USING (customer_id)
