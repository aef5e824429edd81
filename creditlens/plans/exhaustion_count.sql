-- Distinct exhausted debtors.
SELECT COUNT(DISTINCT id) AS exhausted_debtors FROM debtors
WHERE status = 'active' AND debtor_limit IS NOT NULL AND debtor_limit <> 100 AND approved_total >= debtor_limit
