-- Per order date: invoices, revenue, units, products and customers.
SELECT * FROM daily
