SELECT * FROM invoice_docs WHERE list_contains([item.brand FOR item IN items], 'Brivalto')
