-- Per product with return lines: returned lines, units, credit, units sold and return share.
WITH r AS (
    SELECT stock_code, CAST(count(*) AS BIGINT) AS return_lines,
        CAST(-sum(quantity) AS BIGINT) AS returned_quantity,
        CAST(-sum(TRY_CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2))) AS DECIMAL(14,2)) AS credited_amount
    FROM flagged WHERE is_return = 1 GROUP BY stock_code
), s AS (
    SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS sold_quantity FROM sales_detail GROUP BY stock_code
), j AS (
    SELECT r.*, coalesce(s.sold_quantity, 0) AS sold_quantity
    FROM r LEFT JOIN s ON r.stock_code IS NOT DISTINCT FROM s.stock_code
)
SELECT stock_code, return_lines, returned_quantity, credited_amount, sold_quantity,
    CASE WHEN sold_quantity = 0 THEN 0.0
         ELSE CAST(round(CAST(coalesce(returned_quantity, 0) AS DECIMAL(38,10)) * 100 / sold_quantity, 2) AS DOUBLE)
    END AS return_quantity_pct
FROM j
