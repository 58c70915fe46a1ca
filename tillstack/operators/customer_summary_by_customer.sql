-- Per customer across countries: dates, counts, spend, recency and number of countries.
WITH c AS (
    SELECT customer_id,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date,
        CAST(count(DISTINCT order_date) AS BIGINT) AS order_days,
        CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders,
        CAST(sum(quantity) AS BIGINT) AS total_quantity,
        CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount,
        CAST(count(DISTINCT stock_code) AS BIGINT) AS product_count,
        CAST(count(DISTINCT country) AS BIGINT) AS country_count
    FROM sales_detail WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, first_order_date, last_order_date, order_days, total_orders,
    total_quantity, total_amount, product_count,
    CAST(((CAST(total_amount * 100 AS HUGEINT) * 2 + total_orders) // NULLIF(2 * total_orders, 0)) * 0.01
         AS DECIMAL(12,2)) AS avg_order_amount,
    CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM sales_detail)) AS INTEGER)
        AS recency_days,
    country_count
FROM c
