SELECT * FROM {{nest_invoices}}
