-- Revenue of each tenth of the customers, highest spenders first.
WITH c AS (
    SELECT customer_id, coalesce(sum(amount), 0) AS amount FROM sales_detail WHERE customer_id IS NOT NULL GROUP BY customer_id
), p AS (
    SELECT amount, row_number() OVER (ORDER BY amount DESC, customer_id) AS place, count(*) OVER () AS n FROM c
), t AS (
    SELECT CAST((10 * place + n - 1) // n AS INTEGER) AS tenth, CAST(count(*) AS BIGINT) AS customer_count, sum(amount) AS amount
    FROM p GROUP BY tenth
), s AS (
    SELECT *, CAST(100 * sum(amount) OVER () AS HUGEINT) AS whole, CAST(100 * amount AS HUGEINT) AS part,
        CAST(100 * sum(amount) OVER (ORDER BY tenth) AS HUGEINT) AS upto
    FROM t
)
SELECT tenth, customer_count, CAST(amount AS DECIMAL(14,2)) AS total_amount,
    coalesce(CAST((part * 20000 + whole) // nullif(2 * whole, 0) AS DOUBLE) / 100, 0) AS amount_share_pct,
    coalesce(CAST((upto * 20000 + whole) // nullif(2 * whole, 0) AS DOUBLE) / 100, 0) AS cumulative_share_pct
FROM s
