-- Distinct invoices passing every rule: amount present and not negative,
-- no payment without approval or before it, debtor known.
SELECT DISTINCT * FROM invoices
WHERE approved_accounts_receivable_amount IS NOT NULL AND approved_accounts_receivable_amount >= 0
  AND NOT (paid_date IS NOT NULL AND approved_date IS NULL)
  AND NOT COALESCE(paid_date < approved_date, FALSE)
  AND debtor_id IN (SELECT id FROM debtors)
