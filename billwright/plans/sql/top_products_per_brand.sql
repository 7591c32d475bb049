WITH branded AS (
    SELECT product_id, product_name,
           arg_min(brand, product_id) OVER (PARTITION BY lower(strip_accents(rtrim(brand, ' '))))
               AS brand
    FROM products
), sold AS (
    SELECT brand, product_id, product_name, sum(subtotal)::DECIMAL(22, 2) AS net_revenue
    FROM invoice_lines JOIN branded USING (product_id)
    GROUP BY ALL
)
SELECT brand,
       (row_number() OVER (PARTITION BY brand ORDER BY net_revenue DESC, product_id))::INT
           AS rank_no,
       product_id, product_name, net_revenue,
       net_revenue::DOUBLE / nullif(sum(net_revenue) OVER (PARTITION BY brand), 0)::DOUBLE
           AS revenue_share
FROM sold
QUALIFY rank_no <= 3
