-- The 10 countries with the highest revenue, ties by country, ranked 1..10.
WITH c AS (
    SELECT country,
        CAST(count(DISTINCT invoice_no) AS BIGINT) AS order_count,
        CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount,
        CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count
    FROM sales_detail GROUP BY country
)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, country ASC NULLS LAST) AS INTEGER) AS "rank",
    country, order_count, total_amount, customer_count
FROM c
ORDER BY total_amount DESC NULLS LAST, country ASC NULLS LAST
LIMIT 10
