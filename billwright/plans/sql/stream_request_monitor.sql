SELECT date_trunc('hour', requested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS requests,
       sum(deliveries - 1)::BIGINT AS redeliveries,
       count(*) FILTER (items_json IS NOT NULL AND basket IS NULL) AS malformed,
       count(*) FILTER (active IS NOT TRUE) AS barred
FROM {{baskets}} LEFT JOIN customers USING (customer_id)
GROUP BY hour_start
