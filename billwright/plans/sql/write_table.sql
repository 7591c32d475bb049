SELECT * FROM invoice_docs
