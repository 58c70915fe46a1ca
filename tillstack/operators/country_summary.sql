-- Per trimmed country: invoices, revenue and customers.
SELECT country,
    CAST(count(DISTINCT invoice_no) AS BIGINT) AS order_count,
    CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count
FROM sales_detail GROUP BY country
