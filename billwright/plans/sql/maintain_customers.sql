WITH versions AS (
    SELECT * FROM customers
    UNION ALL BY NAME
    SELECT * EXCLUDE (status) FROM {{create_customers}} WHERE status = 'CREATED'
), later AS (
    SELECT calls.*
    FROM change_requests calls JOIN versions USING (customer_id)
    WHERE (calls.request_id < versions.request_id) IS NOT TRUE
), history AS (
    SELECT * FROM versions
    UNION ALL BY NAME
    SELECT customer_id, request_id, false AS active FROM later
    WHERE call_name = 'deactivate_customer'
    UNION ALL BY NAME
    SELECT customer_id, request_id, first_name, last_name, address, active = 1 AS active FROM later
    WHERE call_name = 'update_customer'
      AND (length(first_name) > 45 OR length(last_name) > 45 OR length(address) > 100
           OR later.active NOT IN (0, 1)) IS NOT TRUE
), deleted AS (
    SELECT customer_id FROM later ANTI JOIN invoices USING (customer_id)
    WHERE call_name = 'delete_customer'
)
SELECT customer_id,
       any_value(first_name ORDER BY request_id DESC NULLS LAST) AS first_name,
       any_value(last_name ORDER BY request_id DESC NULLS LAST) AS last_name,
       any_value(address ORDER BY request_id DESC NULLS LAST) AS address,
       any_value(active ORDER BY request_id DESC NULLS LAST) AS active,
       (SELECT count(*) FROM phones WHERE phones.customer_id = history.customer_id) AS phone_count
FROM history ANTI JOIN deleted USING (customer_id)
GROUP BY customer_id
