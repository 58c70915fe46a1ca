-- Pairs of products on at least 1% of all invoices, with support, confidence and lift.
WITH l AS (
    SELECT DISTINCT invoice_no, stock_code FROM sales_detail WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
), t AS (
    SELECT count(DISTINCT invoice_no) AS baskets FROM l
), p AS (
    SELECT stock_code, count(*) AS baskets_with FROM l GROUP BY stock_code
), c AS (
    SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, CAST(count(*) AS BIGINT) AS basket_count
    FROM l a JOIN l b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY a.stock_code, b.stock_code
)
SELECT stock_code_a, stock_code_b, basket_count,
    CAST(basket_count AS DOUBLE) / baskets AS support,
    CAST(basket_count AS DOUBLE) / a.baskets_with AS confidence_ab,
    CAST(basket_count AS DOUBLE) / b.baskets_with AS confidence_ba,
    CAST(basket_count AS DOUBLE) * baskets / (CAST(a.baskets_with AS DOUBLE) * b.baskets_with) AS lift
FROM c, t, p a, p b
WHERE a.stock_code = stock_code_a AND b.stock_code = stock_code_b AND basket_count * 100 >= baskets
