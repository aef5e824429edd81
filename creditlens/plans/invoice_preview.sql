-- The first ten invoice rows by id.
SELECT * FROM invoices ORDER BY id LIMIT 10
