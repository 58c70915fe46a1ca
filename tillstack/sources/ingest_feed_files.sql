-- Delivered lines split into the eight typed base columns.
WITH accepted AS (
    SELECT file_name, line_no,
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
    FROM invoice_feed
    WHERE line <> ''
      AND regexp_replace(line, '^\x{FEFF}', '') <> 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country'
      AND regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){7}')
), t AS (
    SELECT file_name, line_no,
        list_transform(f, lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
            THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, '')) AS v
    FROM accepted
)
SELECT file_name, line_no, v[1] AS invoice_no, v[2] AS stock_code, v[3] AS description,
    TRY_CAST(trim(v[4]) AS INTEGER) AS quantity, v[5] AS invoice_date,
    TRY_CAST(trim(v[6]) AS DECIMAL(12,3)) AS unit_price,
    CASE WHEN TRY_CAST(trim(v[7]) AS DECIMAL(38,6)) = floor(TRY_CAST(trim(v[7]) AS DECIMAL(38,6)))
         THEN TRY_CAST(TRY_CAST(trim(v[7]) AS DECIMAL(38,6)) AS BIGINT) END AS customer_id,
    v[8] AS country
FROM t
