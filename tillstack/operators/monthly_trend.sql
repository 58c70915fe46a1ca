-- Per (year, month): sums of the daily table and revenue per active day to the cent.
SELECT "year", "month", total_orders, total_amount, total_quantity, total_customers, active_days,
    CAST(((CAST(total_amount * 100 AS HUGEINT) * 2 + active_days) // NULLIF(2 * active_days, 0)) * 0.01
         AS DECIMAL(12,2)) AS avg_daily_amount
FROM monthly
