WITH elements AS (
    SELECT request_id,
           generate_subscripts(json_extract(basket, '$[*]'), 1)::INT AS item_no,
           unnest(json_extract(basket, '$[*]')) AS element
    FROM {{baskets}}
    WHERE json_type(basket) = 'ARRAY'
), texts AS (
    SELECT *, element ->> '$.product_id' AS id_text, element ->> '$.quantity' AS quantity_text
    FROM elements
)
SELECT request_id, item_no,
       CASE WHEN regexp_full_match(id_text, '-?(0|[1-9]\d*)')
            THEN TRY_CAST(id_text AS BIGINT) END AS product_id,
       CASE WHEN regexp_full_match(quantity_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN TRY_CAST(quantity_text AS DECIMAL(10, 2)) END AS quantity,
       (json_type(element, '$.product_id') IS NULL OR json_type(element, '$.quantity') IS NULL)
           AS missing_field
FROM texts
