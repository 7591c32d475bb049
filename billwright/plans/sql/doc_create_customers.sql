WITH calls AS (
    SELECT DISTINCT request_id, doc_json FROM doc_requests WHERE call_name = 'create_customer'
), offers AS (
    SELECT request_id, TRY_CAST(TRY_CAST(doc_json AS JSON) ->> '$.customer_id' AS BIGINT) AS id
    FROM calls ANTI JOIN {{validate_documents}} USING (request_id)
)
SELECT request_id,
       CASE WHEN id IS NULL THEN 'INVALID'
            WHEN id IN (SELECT customer_id FROM customer_docs)
                OR request_id > min(request_id) OVER (PARTITION BY id) THEN 'DUPLICATE_KEY'
            ELSE 'INSERTED' END AS status,
       id AS customer_id
FROM calls LEFT JOIN offers USING (request_id)
