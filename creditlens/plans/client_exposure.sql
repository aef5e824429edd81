-- Open volume per client at 2026-06-10 00:00 across all debtors.
WITH open_inv AS (
  SELECT DISTINCT * FROM invoices
  WHERE approved_date IS NOT NULL AND approved_date < TIMESTAMP '2026-06-10 00:00:00'
    AND (paid_date IS NULL OR paid_date >= TIMESTAMP '2026-06-10 00:00:00')
),
per AS (
  SELECT client_id, CAST(SUM(approved_accounts_receivable_amount) AS DOUBLE) / 100 AS open_dollars,
         COUNT(DISTINCT id) AS open_invoices, COUNT(DISTINCT debtor_id) AS debtors
  FROM open_inv GROUP BY client_id
)
SELECT client_id, open_dollars, open_invoices, debtors,
       CASE WHEN (SELECT SUM(open_dollars) FROM per) = 0 THEN NULL
            ELSE 100.0 * open_dollars / (SELECT SUM(open_dollars) FROM per) END AS share_pct
FROM per
