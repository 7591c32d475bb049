SELECT * FROM invoice_docs WHERE customer.first_name = 'Nirelia' AND customer.last_name = 'Ostravin'
