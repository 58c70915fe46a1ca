-- Delivered lines that are neither empty nor a header and do not split into eight fields.
SELECT file_name, line_no, line FROM invoice_feed
WHERE line <> ''
  AND regexp_replace(line, '^\x{FEFF}', '') <> 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country'
  AND NOT regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){7}')
