-- Number of daily rows and mean daily revenue.
SELECT CAST(count(*) AS BIGINT) AS day_count, CAST(avg(total_amount) AS DOUBLE) AS avg_daily_amount
FROM daily
