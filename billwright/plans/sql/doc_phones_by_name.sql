SELECT customer_id, phones FROM customer_docs WHERE first_name = 'Velumar' AND last_name = 'Dorquez'
