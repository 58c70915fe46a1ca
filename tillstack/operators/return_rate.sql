-- Valid sale lines, return lines and the return share, half up to 2 places.
WITH c AS (
    SELECT CAST((SELECT count(*) FROM valid) AS BIGINT) AS valid_lines,
        CAST((SELECT count(*) FROM flagged WHERE is_return = 1) AS BIGINT) AS return_lines
)
SELECT valid_lines, return_lines,
    coalesce(CAST((CAST(return_lines AS HUGEINT) * 20000 + valid_lines + return_lines)
                  // NULLIF(2 * (valid_lines + return_lines), 0) AS DOUBLE) / 100, 0.0) AS return_rate_pct
FROM c
