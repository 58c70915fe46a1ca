-- Every raw line with its return flag.
SELECT *, CASE WHEN starts_with(invoice_no, 'C') THEN 1 ELSE 0 END AS is_return FROM invoice_lines
