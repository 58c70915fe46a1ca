-- Per calendar month: true distinct customers and invoices.
SELECT "year", "month",
    CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
    CAST(count(DISTINCT invoice_no) AS BIGINT) AS unique_orders
FROM sales_detail WHERE order_date IS NOT NULL GROUP BY "year", "month"
