-- Every raw line's amount recomputed to the cent, halves away from zero.
SELECT invoice_no, stock_code, quantity, unit_price,
    TRY_CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2)) AS amount
FROM invoice_lines
