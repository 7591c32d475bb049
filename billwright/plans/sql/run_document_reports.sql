SELECT * FROM (VALUES
  (1, 'doc_customers_with_phones', (SELECT count(*) FROM {{doc_customers_with_phones}})),
  (2, 'doc_phones_by_name', (SELECT count(*) FROM {{doc_phones_by_name}})),
  (3, 'doc_unwind_phones', (SELECT count(*) FROM {{doc_unwind_phones}})),
  (4, 'doc_customers_with_invoices', (SELECT count(*) FROM {{doc_customers_with_invoices}})),
  (5, 'doc_customers_without_invoices', (SELECT count(*) FROM {{doc_customers_without_invoices}})),
  (6, 'doc_invoice_counts', (SELECT count(*) FROM {{doc_invoice_counts}})),
  (7, 'doc_invoices_by_name', (SELECT count(*) FROM {{doc_invoices_by_name}})),
  (8, 'doc_invoiced_products', (SELECT count(*) FROM {{doc_invoiced_products}})),
  (9, 'doc_invoices_by_brand', (SELECT count(*) FROM {{doc_invoices_by_brand}})),
  (10, 'doc_customer_spend', (SELECT count(*) FROM {{doc_customer_spend}})),
  (11, 'doc_invoices_by_date', (SELECT count(*) FROM {{doc_invoices_by_date}})),
  (12, 'doc_uninvoiced_products', (SELECT count(*) FROM {{doc_uninvoiced_products}}))
) AS reports (report_no, report_name, row_count)
