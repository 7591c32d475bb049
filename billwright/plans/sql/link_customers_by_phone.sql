WITH RECURSIVE holders AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY area_code, digits) AS lowest
    FROM (SELECT *, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM phones)
    SEMI JOIN customers USING (customer_id)
    WHERE digits != ''
), links (customer_id, other_id) AS MATERIALIZED (
    SELECT customer_id, lowest FROM holders UNION SELECT lowest, customer_id FROM holders
), reached AS (
    SELECT customer_id, customer_id AS origin FROM customers
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (customer_id) WHERE origin < other_id
)
SELECT customer_id, group_id, count(*) OVER members AS group_size,
       coalesce(sum(spent) OVER members, 0)::DECIMAL(22, 2) AS group_spend
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
LEFT JOIN (SELECT customer_id, sum(gross_total) AS spent FROM invoices GROUP BY customer_id)
    USING (customer_id)
WINDOW members AS (PARTITION BY group_id)
