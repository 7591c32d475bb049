SELECT customer_id, first_name, last_name, address, active,
       phone.area_code, phone.phone_number, phone.phone_type
FROM (SELECT *, unnest(phones) AS phone FROM customer_docs)
