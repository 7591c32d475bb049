WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN length(first_name) > 45 OR length(last_name) > 45 OR length(address) > 100
                    THEN 'TOO_LONG'
                WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers)
                    THEN 'NOT_FOUND'
                WHEN active NOT IN (0, 1) THEN 'BAD_VALUE'
                ELSE 'UPDATED' END AS status
    FROM change_requests
    WHERE call_name = 'update_customer'
), updated AS (
    SELECT request_id,
           coalesce(last_value(c.first_name IGNORE NULLS) OVER so_far, s.first_name) AS first_name,
           coalesce(last_value(c.last_name IGNORE NULLS) OVER so_far, s.last_name) AS last_name,
           coalesce(last_value(c.address IGNORE NULLS) OVER so_far, s.address) AS address,
           coalesce(last_value(c.active = 1 IGNORE NULLS) OVER so_far, s.active) AS active
    FROM calls c JOIN customers s USING (customer_id)
    WHERE status = 'UPDATED'
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY request_id)
)
SELECT *
FROM (SELECT request_id, status, customer_id FROM calls) LEFT JOIN updated USING (request_id)
