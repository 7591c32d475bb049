SELECT *,
       round(net_total * 0.21, 2)::DECIMAL(24, 2) AS vat,
       (net_total + vat)::DECIMAL(24, 2) AS gross_total,
       gross_total > 9999999999.99 AS too_large
FROM (
    SELECT request_id, count(*) AS line_count, sum(subtotal)::DECIMAL(24, 2) AS net_total
    FROM {{price_lines}}
    GROUP BY request_id
)
