-- Share of customers (all countries together) with at least two invoices.
WITH per_customer AS (
    SELECT customer_id, count(DISTINCT invoice_no) AS total_orders
    FROM sales_detail WHERE customer_id IS NOT NULL GROUP BY customer_id
), c AS (
    SELECT CAST(count(*) AS BIGINT) AS total_users,
        CAST(count(*) FILTER (WHERE total_orders >= 2) AS BIGINT) AS repurchase_users
    FROM per_customer
)
SELECT total_users, repurchase_users,
    coalesce(CAST((CAST(repurchase_users AS HUGEINT) * 20000 + total_users) // NULLIF(2 * total_users, 0)
                  AS DOUBLE) / 100, 0.0) AS repurchase_rate_pct
FROM c
