-- Cohorts by first purchase month: active customers, revenue and retention by months since.
WITH known AS (
    SELECT customer_id, date_trunc('month', order_date) AS month_start, amount
    FROM sales_detail WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), firsts AS (
    SELECT customer_id, min(month_start) AS cohort_month FROM known GROUP BY customer_id
), act AS (
    SELECT CAST(f.cohort_month AS DATE) AS cohort_month,
        CAST(date_diff('month', f.cohort_month, k.month_start) AS INTEGER) AS months_since,
        k.customer_id, k.amount
    FROM known k JOIN firsts f USING (customer_id)
), g AS (
    SELECT cohort_month, months_since,
        CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
        CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount
    FROM act GROUP BY cohort_month, months_since
)
SELECT g.cohort_month, g.months_since, g.active_customers, g.total_amount,
    coalesce(CAST((CAST(g.active_customers AS HUGEINT) * 20000 + b.active_customers)
                  // NULLIF(2 * b.active_customers, 0) AS DOUBLE) / 100, 0.0) AS retention_pct
FROM g JOIN g AS b ON b.cohort_month = g.cohort_month AND b.months_since = 0
