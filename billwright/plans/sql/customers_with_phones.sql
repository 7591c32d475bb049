SELECT * FROM customers JOIN phones USING (customer_id)
