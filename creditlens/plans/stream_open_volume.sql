-- Open dollars and invoices per debtor at 2026-06-10 00:00, each invoice once.
SELECT debtor_id, CAST(SUM(approved_accounts_receivable_amount) AS DOUBLE) / 100 AS open_dollars,
       COUNT(DISTINCT id) AS open_invoices
FROM (SELECT DISTINCT * FROM invoices
      WHERE approved_date IS NOT NULL AND approved_date < CAST(DATE '2026-06-10' AS TIMESTAMP)
        AND (paid_date IS NULL OR paid_date >= CAST(DATE '2026-06-10' AS TIMESTAMP)))
GROUP BY debtor_id
