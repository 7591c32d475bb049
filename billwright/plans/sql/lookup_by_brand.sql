SELECT * FROM {{doc_invoices_by_brand}}
