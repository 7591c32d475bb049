WITH sales AS (
    SELECT product_id, unit_price, invoice_date,
           row_number() OVER (PARTITION BY product_id ORDER BY invoice_date, invoice_id, line_no)
               AS place
    FROM invoice_lines JOIN invoices USING (invoice_id)
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY place) AS run
    FROM sales
)
SELECT product_id, row_number() OVER spells AS spell_no, unit_price,
       lag(unit_price) OVER spells AS previous_price,
       min(invoice_date) AS first_sold, max(invoice_date) AS last_sold, count(*) AS line_count
FROM runs
GROUP BY product_id, unit_price, run
WINDOW spells AS (PARTITION BY product_id ORDER BY min(place))
