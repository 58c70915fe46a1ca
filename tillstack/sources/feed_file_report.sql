-- Per delivered file: lines by kind and whether the file is a resend.
WITH k AS (
    SELECT file_name,
        CASE WHEN line = '' THEN 'empty'
             WHEN regexp_replace(line, '^\x{FEFF}', '') = 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country' THEN 'header'
             WHEN regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){7}') THEN 'accepted'
             ELSE 'rejected' END AS kind
    FROM invoice_feed
)
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
    CAST(count(*) FILTER (WHERE kind = 'header') AS BIGINT) AS header_lines,
    CAST(count(*) FILTER (WHERE kind = 'empty') AS BIGINT) AS empty_lines,
    CAST(count(*) FILTER (WHERE kind = 'rejected') AS BIGINT) AS quarantined_lines,
    CAST(count(*) FILTER (WHERE kind = 'accepted') AS BIGINT) AS accepted_lines,
    ends_with(file_name, '_resend.csv') AS is_resend
FROM k GROUP BY file_name
