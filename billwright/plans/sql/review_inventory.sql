WITH sales AS (
    SELECT product_id, sum(quantity) AS sold, sum(subtotal) AS revenue,
           (SELECT max(invoice_date) FROM invoices) - min(invoice_date) + 1 AS days_on_sale,
           (SELECT max(invoice_date) FROM invoices) - max(invoice_date) AS idle_days
    FROM invoice_lines JOIN invoices USING (invoice_id) GROUP BY product_id
), ranked AS (
    SELECT product_id, sum(revenue) OVER () AS total,
           sum(revenue) OVER (ORDER BY revenue DESC, product_id) - revenue AS ahead
    FROM sales JOIN products USING (product_id) WHERE revenue > 0
)
SELECT product_id, (stock * price::DECIMAL(22, 2))::DECIMAL(22, 2) AS stock_value,
       coalesce(sold, 0)::DECIMAL(22, 2) AS sold_quantity,
       coalesce(revenue, 0)::DECIMAL(22, 2) AS net_revenue, idle_days::INTEGER AS idle_days,
       CASE WHEN sold > 0 THEN stock / (sold::DOUBLE / days_on_sale) END AS cover_days,
       CASE WHEN 100 * ahead < 80 * total THEN 'A' WHEN 100 * ahead < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM products LEFT JOIN sales USING (product_id) LEFT JOIN ranked USING (product_id)
