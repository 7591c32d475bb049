SELECT * FROM (VALUES
  (1, 'customers_with_phones', (SELECT count(*) FROM {{customers_with_phones}})),
  (2, 'phones_by_name', (SELECT count(*) FROM {{phones_by_name}})),
  (3, 'phones_with_customer', (SELECT count(*) FROM {{phones_with_customer}})),
  (4, 'customers_with_invoices', (SELECT count(*) FROM {{customers_with_invoices}})),
  (5, 'customers_without_invoices', (SELECT count(*) FROM {{customers_without_invoices}})),
  (6, 'invoice_counts', (SELECT count(*) FROM {{invoice_counts}})),
  (7, 'invoices_by_name', (SELECT count(*) FROM {{invoices_by_name}})),
  (8, 'invoiced_products', (SELECT count(*) FROM {{invoiced_products}})),
  (9, 'invoices_by_brand', (SELECT count(*) FROM {{invoices_by_brand}})),
  (10, 'customer_spend', (SELECT count(*) FROM {{customer_spend}})),
  (11, 'invoices_by_date', (SELECT count(*) FROM {{invoices_by_date}})),
  (12, 'uninvoiced_products', (SELECT count(*) FROM {{uninvoiced_products}}))
) AS reports (report_no, report_name, row_count)
