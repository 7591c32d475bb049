SELECT CASE grouping(y, m, d) WHEN 0 THEN 'DAY' WHEN 1 THEN 'MONTH' WHEN 3 THEN 'YEAR'
            ELSE 'ALL' END AS period_kind,
       coalesce(d, m, y)::DATE AS period_start,
       count(*) AS invoice_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(net_total), 0)::DECIMAL(22, 2) AS net_total,
       coalesce(sum(vat), 0)::DECIMAL(22, 2) AS vat,
       coalesce(sum(gross_total), 0)::DECIMAL(22, 2) AS gross_total
FROM (
    SELECT *, date_trunc('year', invoice_date) AS y, date_trunc('month', invoice_date) AS m,
           invoice_date AS d
    FROM invoices
)
GROUP BY ROLLUP (y, m, d)
