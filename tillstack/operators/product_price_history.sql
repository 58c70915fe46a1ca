-- Periods of unchanged price: each day's usual price, and the next day on which it differs.
WITH usual AS (
    SELECT stock_code, order_date, unit_price FROM sales_detail
    WHERE stock_code IS NOT NULL AND order_date IS NOT NULL
    GROUP BY stock_code, order_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code, order_date ORDER BY count(*) DESC, unit_price DESC) = 1
), marked AS (
    SELECT *, lag(unit_price) OVER (PARTITION BY stock_code ORDER BY order_date) AS previous_price FROM usual
), periods AS (
    SELECT stock_code, order_date AS valid_from, unit_price, previous_price,
        lead(order_date) OVER (PARTITION BY stock_code ORDER BY order_date) AS next_from
    FROM marked WHERE previous_price IS DISTINCT FROM unit_price
)
SELECT p.stock_code, valid_from, CAST(next_from - INTERVAL 1 DAY AS DATE) AS valid_to, p.unit_price, previous_price,
    count(DISTINCT s.order_date) AS sale_days, CAST(sum(s.quantity) AS BIGINT) AS total_quantity
FROM periods p JOIN sales_detail s
    ON s.stock_code = p.stock_code AND s.order_date >= valid_from AND (next_from IS NULL OR s.order_date < next_from)
GROUP BY ALL
