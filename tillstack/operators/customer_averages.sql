-- Number of users, mean spend and mean invoice count.
SELECT CAST(count(*) AS BIGINT) AS user_count,
    CAST(avg(total_amount) AS DOUBLE) AS avg_total_amount,
    CAST(avg(total_orders) AS DOUBLE) AS avg_total_orders
FROM users
