-- Every raw row as duplicate, return, rejected or sale.
SELECT CAST((SELECT count(*) FROM invoice_lines) AS BIGINT) AS raw_rows,
    CAST((SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM raw_dedup) AS BIGINT) AS duplicate_rows,
    CAST((SELECT count(*) FROM flagged WHERE is_return = 1) AS BIGINT) AS return_rows,
    CAST((SELECT count(*) FROM flagged WHERE is_return = 0) - (SELECT count(*) FROM valid) AS BIGINT) AS rejected_rows,
    CAST((SELECT count(*) FROM valid) AS BIGINT) AS sales_rows
