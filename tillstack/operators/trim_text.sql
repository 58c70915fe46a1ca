-- Every raw line's country and description without edge spaces.
SELECT invoice_no, stock_code, trim(country, ' ') AS country, trim(description, ' ') AS description
FROM invoice_lines
