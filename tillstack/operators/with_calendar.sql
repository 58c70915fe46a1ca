-- Every raw line's parsed invoice time and calendar parts.
WITH t AS (
    SELECT invoice_no, stock_code,
        CASE WHEN regexp_full_match(invoice_date,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
             THEN coalesce(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'),
                           try_strptime(invoice_date, '%Y-%m-%d %H:%M'))
        END AS ts
    FROM invoice_lines
)
SELECT invoice_no, stock_code, ts AS invoice_date, CAST(ts AS DATE) AS order_date,
    CAST(year(ts) AS INTEGER) AS "year", CAST(month(ts) AS INTEGER) AS "month",
    CAST(quarter(ts) AS INTEGER) AS quarter, CAST(dayofweek(ts) + 1 AS INTEGER) AS "dayofweek",
    CAST(hour(ts) AS INTEGER) AS "hour"
FROM t
