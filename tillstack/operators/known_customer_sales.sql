-- Cleaned sales fact rows with a known customer.
SELECT * FROM sales_detail WHERE customer_id IS NOT NULL
