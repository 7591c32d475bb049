WITH branded AS (
    SELECT product_id, product_name,
           arg_min(brand, product_id) OVER (PARTITION BY lower(strip_accents(rtrim(brand, ' '))))
               AS brand
    FROM products
)
SELECT brand, date_trunc('month', invoice_date)::DATE AS invoice_month,
       count(DISTINCT invoice_id) AS invoice_count,
       sum(quantity)::DECIMAL(22, 2) AS quantity,
       sum(subtotal)::DECIMAL(22, 2) AS net_revenue,
       sum(round(quantity::DECIMAL(20, 2) * unit_price, 2) - subtotal)::DECIMAL(28, 2)
           AS discount_given
FROM invoice_lines JOIN invoices USING (invoice_id) JOIN branded USING (product_id)
GROUP BY ALL
