-- Deduplicated sales lines with each defect that drops them or leaves a gap in the totals.
WITH f AS (
    SELECT *, coalesce(quantity <= 0, TRUE) AS bad_quantity, coalesce(unit_price <= 0, TRUE) AS bad_price
    FROM flagged WHERE is_return = 0
), v AS (
    SELECT *, CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
        THEN coalesce(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'), try_strptime(invoice_date, '%Y-%m-%d %H:%M')) END AS ts
    FROM f WHERE NOT bad_quantity AND NOT bad_price
)
SELECT 'bad_quantity' AS defect, CAST(count(*) FILTER (bad_quantity) AS BIGINT) AS line_count FROM f
UNION ALL SELECT 'bad_price', count(*) FILTER (bad_price) FROM f
UNION ALL SELECT 'no_invoice_no', count(*) FILTER (invoice_no IS NULL) FROM v
UNION ALL SELECT 'no_stock_code', count(*) FILTER (stock_code IS NULL) FROM v
UNION ALL SELECT 'no_customer', count(*) FILTER (customer_id IS NULL) FROM v
UNION ALL SELECT 'no_country', count(*) FILTER (country IS NULL) FROM v
UNION ALL SELECT 'bad_time', count(*) FILTER (ts IS NULL) FROM v
UNION ALL SELECT 'amount_too_large', count(*) FILTER (round(quantity::DECIMAL(18,0) * unit_price, 2) >= 10000000000) FROM v
