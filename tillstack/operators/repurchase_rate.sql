-- Share of (customer, country) users with at least two invoices, half up to 2 places.
WITH c AS (
    SELECT CAST(count(*) AS BIGINT) AS total_users,
        CAST(count(*) FILTER (WHERE total_orders >= 2) AS BIGINT) AS repurchase_users
    FROM users
)
SELECT total_users, repurchase_users,
    coalesce(CAST((CAST(repurchase_users AS HUGEINT) * 20000 + total_users) // NULLIF(2 * total_users, 0)
                  AS DOUBLE) / 100, 0.0) AS repurchase_rate_pct
FROM c
