-- Active debtors with a real limit whose open dollars at 2026-06-10 00:00,
-- computed from invoices, reach the limit.
WITH vol AS (
SELECT debtor_id, CAST(SUM(approved_accounts_receivable_amount) AS DOUBLE) / 100 AS open_dollars,
       COUNT(DISTINCT id) AS open_invoices
FROM (SELECT DISTINCT * FROM invoices
      WHERE approved_date IS NOT NULL AND approved_date < CAST(DATE '2026-06-10' AS TIMESTAMP)
        AND (paid_date IS NULL OR paid_date >= CAST(DATE '2026-06-10' AS TIMESTAMP)))
GROUP BY debtor_id
)
SELECT d.id, v.open_dollars, CAST(d.debtor_limit AS DOUBLE) / 100 AS limit_dollars,
       v.open_dollars - CAST(d.debtor_limit AS DOUBLE) / 100 AS excess
FROM debtors d JOIN vol v ON v.debtor_id = d.id
WHERE d.status = 'active' AND d.debtor_limit IS NOT NULL AND d.debtor_limit <> 100
  AND v.open_dollars >= CAST(d.debtor_limit AS DOUBLE) / 100
