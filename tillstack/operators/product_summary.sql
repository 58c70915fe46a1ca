-- Per product: least description, units, revenue, reach and plain mean line price.
SELECT stock_code, min(description) AS description,
    CAST(sum(quantity) AS BIGINT) AS total_quantity,
    CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount,
    CAST(count(DISTINCT invoice_no) AS BIGINT) AS order_count,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
    CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_unit_price
FROM sales_detail GROUP BY stock_code
