-- Shared steps of the sales fact table, as named subqueries: deduplicated raw lines,
-- the return flag, the valid sales and the cleaned fact rows.  DuckDB dialect.
raw_dedup AS (
    SELECT * FROM invoice_lines
    QUALIFY row_number() OVER (
        PARTITION BY invoice_no, stock_code, invoice_date
        ORDER BY quantity NULLS LAST, unit_price NULLS LAST, customer_id NULLS LAST,
                 country NULLS LAST, description NULLS LAST, amount NULLS LAST,
                 "year" NULLS LAST, "month" NULLS LAST, "day" NULLS LAST,
                 "hour" NULLS LAST, day_of_week NULLS LAST) = 1
),
flagged AS (
    SELECT *, CASE WHEN starts_with(invoice_no, 'C') THEN 1 ELSE 0 END AS is_return
    FROM raw_dedup
),
valid AS (
    SELECT * FROM flagged WHERE is_return = 0 AND quantity > 0 AND unit_price > 0
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(invoice_date,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
             THEN coalesce(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'),
                           try_strptime(invoice_date, '%Y-%m-%d %H:%M'))
        END AS ts
    FROM valid
),
sales_detail AS (
    SELECT invoice_no, stock_code, quantity, ts AS invoice_date, unit_price, customer_id,
        is_return,
        CAST(ts AS DATE) AS order_date,
        CAST(year(ts) AS INTEGER) AS "year",
        CAST(month(ts) AS INTEGER) AS "month",
        CAST(quarter(ts) AS INTEGER) AS quarter,
        CAST(dayofweek(ts) + 1 AS INTEGER) AS "dayofweek",
        CAST(hour(ts) AS INTEGER) AS "hour",
        TRY_CAST(round(quantity * unit_price, 2) AS DECIMAL(12,2)) AS amount,
        trim(country, ' ') AS country,
        trim(description, ' ') AS description
    FROM parsed
),
daily AS (
    SELECT order_date,
        CAST(year(order_date) AS INTEGER) AS "year",
        CAST(month(order_date) AS INTEGER) AS "month",
        CAST(quarter(order_date) AS INTEGER) AS quarter,
        CAST(dayofweek(order_date) + 1 AS INTEGER) AS "dayofweek",
        CAST(count(DISTINCT invoice_no) AS BIGINT) AS order_count,
        CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount,
        CAST(sum(quantity) AS BIGINT) AS total_quantity,
        CAST(count(DISTINCT stock_code) AS BIGINT) AS product_count,
        CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count
    FROM sales_detail
    GROUP BY order_date
),
users AS (
    SELECT customer_id, country,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date,
        CAST(count(DISTINCT order_date) AS BIGINT) AS order_days,
        CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders,
        CAST(sum(quantity) AS BIGINT) AS total_quantity,
        CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount,
        CAST(count(DISTINCT stock_code) AS BIGINT) AS product_count
    FROM sales_detail
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, country
),
monthly AS (
    SELECT "year", "month",
        CAST(sum(order_count) AS BIGINT) AS total_orders,
        CAST(sum(total_amount) AS DECIMAL(14,2)) AS total_amount,
        CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
        CAST(sum(customer_count) AS BIGINT) AS total_customers,
        CAST(count(order_date) AS BIGINT) AS active_days
    FROM daily
    GROUP BY "year", "month"
)
