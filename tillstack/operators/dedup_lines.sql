-- Raw lines with one survivor per (invoice_no, stock_code, invoice_date).
SELECT * FROM raw_dedup
