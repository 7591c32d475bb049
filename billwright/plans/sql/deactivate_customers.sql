SELECT DISTINCT request_id, if(s.customer_id IS NULL, 'NOT_FOUND', 'DEACTIVATED') AS status,
       c.customer_id, s.first_name, s.last_name, s.address,
       if(s.customer_id IS NULL, NULL, false) AS active
FROM change_requests c LEFT JOIN customers s ON s.customer_id = c.customer_id
WHERE call_name = 'deactivate_customer'
