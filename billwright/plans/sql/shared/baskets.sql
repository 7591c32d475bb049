-- The distinct purchase requests; `basket` is null unless the text is strict JSON.
SELECT requests.*, parsed AS basket
FROM (SELECT *, count(*) AS deliveries FROM invoice_requests GROUP BY ALL) requests
LEFT JOIN {{valid_json}} ON text = items_json
