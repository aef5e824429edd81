-- Per debtor with approved invoices: name of the earliest (created_at, id)
-- invoice, years since the earliest creation, lifetime approved dollars and count.
WITH inv AS (SELECT DISTINCT * FROM invoices WHERE approved_date IS NOT NULL),
named AS (
  SELECT debtor_id, debtor_selected_name AS name,
         ROW_NUMBER() OVER (PARTITION BY debtor_id ORDER BY created_at, id) AS rn FROM inv
)
SELECT i.debtor_id, n.name,
       CAST(date_diff('day', CAST(MIN(i.created_at) AS DATE), DATE '2026-06-10') AS DOUBLE) / 365 AS years_in_business,
       CAST(SUM(i.approved_accounts_receivable_amount) AS DOUBLE) / 100 AS approved_dollars,
       COUNT(DISTINCT i.id) AS approved_count
FROM inv i JOIN named n ON n.debtor_id IS NOT DISTINCT FROM i.debtor_id AND n.rn = 1
GROUP BY i.debtor_id, n.name
