WITH demand AS (
    SELECT product_id,
           sum(ceil(quantity - 0.5)) FILTER (status = 'CREATED') AS sold,
           sum(quantity) FILTER (status = 'INSUFFICIENT_STOCK') AS refused
    FROM {{create_invoices}} JOIN {{consolidate_items}} USING (request_id)
    GROUP BY product_id
)
SELECT product_id, stock AS opening_stock, coalesce(sold, 0)::BIGINT AS units_sold,
       (stock - units_sold)::INT AS closing_stock,
       coalesce(refused, 0)::DECIMAL(22, 2) AS refused_quantity
FROM products LEFT JOIN demand USING (product_id)
