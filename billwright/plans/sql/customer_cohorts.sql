WITH members AS (
    SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS cohort_month
    FROM invoices GROUP BY customer_id
), calendar AS (
    SELECT cohort_month, cohort_size, unnest(generate_series(
        0, date_diff('month', cohort_month, (SELECT max(invoice_date) FROM invoices)))) AS month_no
    FROM (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)
), activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, invoice_date) AS month_no,
           count(DISTINCT customer_id) AS active, sum(net_total) AS revenue
    FROM invoices JOIN members USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, month_no::INTEGER AS month_no, cohort_size, coalesce(active, 0) AS buyers,
       coalesce(active, 0) / cohort_size AS retention,
       coalesce(revenue, 0)::DECIMAL(22, 2) AS net_revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_no))::DECIMAL(22, 2)
           AS cumulative_revenue
FROM calendar LEFT JOIN activity USING (cohort_month, month_no)
