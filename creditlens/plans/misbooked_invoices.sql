-- Invoices typed with a name that another debtor has and their own doesn't.
WITH named AS (
    SELECT id, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g')) AS name FROM debtors
), typed AS (
    SELECT DISTINCT *, trim(regexp_replace(lower(debtor_selected_name), '[ \t\r\n]+', ' ', 'g')) AS typed_name FROM invoices
)
SELECT t.id, t.debtor_id, t.debtor_selected_name, count(*) AS candidates,
    CASE WHEN count(*) = 1 THEN min(n.id) END AS suggested_debtor_id,
    any_value(t.approved_accounts_receivable_amount) / 100.0::DOUBLE AS amount,
    coalesce(any_value(t.approved_date) < DATE '2026-06-10'
        AND coalesce(any_value(t.paid_date) >= DATE '2026-06-10', true), false) AS is_open
FROM typed t JOIN named n ON n.name = t.typed_name AND n.name <> ''
WHERE NOT EXISTS (SELECT 1 FROM named o WHERE o.id = t.debtor_id AND o.name = t.typed_name)
GROUP BY t.id, t.debtor_id, t.debtor_selected_name
