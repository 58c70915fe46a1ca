-- Anonymous fact rows, first and last sale date, and countries with NULL counted once.
SELECT CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_rows,
    min(order_date) AS first_date, max(order_date) AS last_date,
    CAST(count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS country_count
FROM sales_detail
