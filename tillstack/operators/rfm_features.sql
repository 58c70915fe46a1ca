-- Per user: recency, frequency and spend.
SELECT customer_id,
    CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM sales_detail)) AS INTEGER) AS "R",
    total_orders AS "F", total_amount AS "M"
FROM users
