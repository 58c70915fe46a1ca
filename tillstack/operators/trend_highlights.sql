-- Months with sales, mean monthly revenue to the cent and the peak month (earliest on ties).
WITH m AS (SELECT * FROM monthly WHERE "year" IS NOT NULL AND "month" IS NOT NULL),
peak AS (SELECT "year", "month", total_amount FROM m ORDER BY total_amount DESC, "year", "month" LIMIT 1)
SELECT CAST((SELECT count(*) FROM m) AS BIGINT) AS month_count,
    CAST(((CAST((SELECT sum(total_amount) FROM m) * 100 AS HUGEINT) * 2 + (SELECT count(*) FROM m))
          // NULLIF(2 * (SELECT count(*) FROM m), 0)) * 0.01 AS DECIMAL(14,2)) AS avg_monthly_amount,
    (SELECT "year" FROM peak) AS peak_year,
    (SELECT "month" FROM peak) AS peak_month,
    (SELECT total_amount FROM peak) AS peak_amount
