-- The cleaned sales fact table.
SELECT * FROM sales_detail
