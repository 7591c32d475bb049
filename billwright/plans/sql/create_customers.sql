WITH calls AS (
    SELECT DISTINCT *,
           CASE WHEN length(first_name) > 45 OR length(last_name) > 45 OR length(address) > 100
                    THEN 'TOO_LONG'
                WHEN first_name IS NULL OR last_name IS NULL THEN 'MISSING_VALUE'
                WHEN active NOT IN (0, 1) THEN 'BAD_VALUE'
                ELSE 'CREATED' END AS status
    FROM change_requests
    WHERE call_name = 'create_customer'
), created AS (
    SELECT request_id,
           (SELECT coalesce(max(customer_id), 0) FROM customers)
               + row_number() OVER (ORDER BY request_id) AS customer_id,
           first_name, last_name, address, active IS DISTINCT FROM 0 AS active
    FROM calls
    WHERE status = 'CREATED'
)
SELECT * FROM (SELECT request_id, status FROM calls) LEFT JOIN created USING (request_id)
