-- Rows before and after deduplication and the number removed.
SELECT CAST((SELECT count(*) FROM invoice_lines) AS BIGINT) AS rows_before,
    CAST((SELECT count(*) FROM raw_dedup) AS BIGINT) AS rows_after,
    CAST((SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM raw_dedup) AS BIGINT) AS rows_removed
