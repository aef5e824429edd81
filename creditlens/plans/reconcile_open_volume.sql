-- Stored open volume of each active debtor against its open invoices.
WITH owed AS (
    SELECT debtor_id, sum(approved_accounts_receivable_amount) AS cents
    FROM (SELECT DISTINCT * FROM invoices)
    WHERE approved_date < DATE '2026-06-10' AND (paid_date IS NULL OR paid_date >= DATE '2026-06-10')
    GROUP BY debtor_id
), both_volumes AS (
    SELECT d.id, d.debtor_limit, d.approved_total AS stored, coalesce(o.cents, 0)::BIGINT AS owed
    FROM debtors d LEFT JOIN owed o ON o.debtor_id = d.id WHERE d.status = 'active'
)
SELECT id, stored / 100.0::DOUBLE AS stored_open, owed / 100.0::DOUBLE AS invoice_open, (stored - owed) / 100.0::DOUBLE AS difference,
    coalesce(debtor_limit <> 100 AND stored >= debtor_limit, false) AS exhausted_by_stored,
    coalesce(debtor_limit <> 100 AND owed >= debtor_limit, false) AS exhausted_by_invoices
FROM both_volumes
