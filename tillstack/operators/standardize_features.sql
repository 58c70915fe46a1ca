-- Per user: z-scores of recency, frequency and spend over users with all three present.
WITH f AS (
    SELECT customer_id, country,
        CAST(date_diff('day', last_order_date, (SELECT max(order_date) FROM sales_detail)) AS DOUBLE) AS r,
        CAST(total_orders AS DOUBLE) AS f, CAST(total_amount AS DOUBLE) AS m
    FROM users
), s AS (
    SELECT avg(r) AS mr, stddev_samp(r) AS sr, avg(f) AS mf, stddev_samp(f) AS sf,
        avg(m) AS mm, stddev_samp(m) AS sm
    FROM f WHERE r IS NOT NULL AND f IS NOT NULL AND m IS NOT NULL
)
SELECT customer_id, country,
    CASE WHEN r IS NOT NULL AND f IS NOT NULL AND m IS NOT NULL THEN coalesce((r - mr) / NULLIF(sr, 0), 0.0) END AS z_r,
    CASE WHEN r IS NOT NULL AND f IS NOT NULL AND m IS NOT NULL THEN coalesce((f - mf) / NULLIF(sf, 0), 0.0) END AS z_f,
    CASE WHEN r IS NOT NULL AND f IS NOT NULL AND m IS NOT NULL THEN coalesce((m - mm) / NULLIF(sm, 0), 0.0) END AS z_m
FROM f, s
