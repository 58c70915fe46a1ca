-- Per (customer, country): last order date, the table-wide latest date and the days between.
SELECT customer_id, country, max(order_date) AS last_order_date,
    (SELECT max(order_date) FROM sales_detail) AS as_of_date,
    CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM sales_detail)) AS INTEGER)
        AS recency_days
FROM sales_detail WHERE customer_id IS NOT NULL GROUP BY customer_id, country
