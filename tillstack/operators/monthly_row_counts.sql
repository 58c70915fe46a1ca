-- Raw rows per precomputed source (year, month).
SELECT "year", "month", CAST(count(*) AS BIGINT) AS "rows" FROM invoice_lines GROUP BY "year", "month"
