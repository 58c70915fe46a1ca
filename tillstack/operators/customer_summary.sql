-- Per (customer, country): dates, counts, spend, spend per invoice to the cent, recency.
SELECT customer_id, country, first_order_date, last_order_date, order_days, total_orders,
    total_quantity, total_amount, product_count,
    CAST(((CAST(total_amount * 100 AS HUGEINT) * 2 + total_orders) // NULLIF(2 * total_orders, 0)) * 0.01
         AS DECIMAL(12,2)) AS avg_order_amount,
    CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM sales_detail)) AS INTEGER)
        AS recency_days
FROM users
