SELECT * EXCLUDE (extras) FROM customer_docs
