WITH embedded AS (
    SELECT customer_id,
           list(struct_pack(area_code, phone_number, phone_type) ORDER BY area_code, phone_number)
               AS found
    FROM phones
    GROUP BY ALL
), built AS (
    SELECT customers.*, coalesce(found, []) AS phones
    FROM customers LEFT JOIN embedded USING (customer_id)
)
SELECT b.*, coalesce(d.extras, []) AS extras,
       CASE WHEN d.customer_id IS NULL THEN 'INSERTED'
            WHEN (b.first_name, b.last_name, b.address, b.active, list_sort(b.phones))
                 IS DISTINCT FROM
                 (d.first_name, d.last_name, d.address, d.active, list_sort(d.phones))
                THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS merge_result
FROM built b LEFT JOIN customer_docs d ON d.customer_id = b.customer_id
UNION ALL
SELECT *, 'KEPT' FROM customer_docs ANTI JOIN customers USING (customer_id)
