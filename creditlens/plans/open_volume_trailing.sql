-- Daily open volume of every active debtor at midnight of each of the 91
-- dates ending 2026-06-10; every invoice tested against every date.
WITH dates AS (
  SELECT CAST(d AS DATE) AS snapshot_date
  FROM unnest(generate_series(DATE '2026-06-10' - 90, DATE '2026-06-10', INTERVAL 1 DAY)) AS t(d)
),
inv AS (SELECT DISTINCT * FROM invoices)
SELECT i.debtor_id AS id, s.snapshot_date,
       CAST(SUM(i.approved_accounts_receivable_amount) AS DOUBLE) / 100 AS approved_amount
FROM dates s
JOIN inv i
  ON i.approved_date IS NOT NULL
 AND i.approved_date < CAST(s.snapshot_date AS TIMESTAMP)
 AND (i.paid_date IS NULL OR i.paid_date >= CAST(s.snapshot_date AS TIMESTAMP))
WHERE i.debtor_id IN (SELECT id FROM debtors WHERE status = 'active')
GROUP BY i.debtor_id, s.snapshot_date
