WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT invoice_id, product_id FROM invoice_lines)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.baskets AS invoices_a, b.baskets AS invoices_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT invoice_id) FROM invoice_lines)
           / (a.baskets::DOUBLE * b.baskets) AS lift
FROM entries a JOIN entries b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
