SELECT * EXCLUDE (status) FROM {{create_invoices}} WHERE status = 'CREATED'
