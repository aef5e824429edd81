-- Approved invoices of all debtors, once per id, amounts in dollars.
SELECT DISTINCT id, debtor_id, client_id, created_at, approved_date, paid_date,
       CAST(approved_accounts_receivable_amount AS DOUBLE) / 100 AS amount
FROM invoices WHERE approved_date IS NOT NULL
