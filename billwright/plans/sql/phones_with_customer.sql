SELECT area_code, phone_number, phone_type, customer_id, first_name, last_name, address, active
FROM phones LEFT JOIN customers USING (customer_id)
