-- Open dollars per client at 2026-06-10 00:00, and the part owed by debtors
-- that are exhausted now (active, stored volume at or over a real limit).
WITH open_inv AS (
  SELECT DISTINCT id, debtor_id, client_id, approved_accounts_receivable_amount AS cents
  FROM invoices
  WHERE approved_date IS NOT NULL AND approved_date < TIMESTAMP '2026-06-10 00:00:00'
    AND (paid_date IS NULL OR paid_date >= TIMESTAMP '2026-06-10 00:00:00')
),
exhausted AS (
  SELECT DISTINCT id FROM debtors
  WHERE status = 'active' AND debtor_limit IS NOT NULL AND debtor_limit <> 100
    AND approved_total >= debtor_limit
),
flagged AS (
  SELECT o.*, e.id IS NOT NULL AS is_exhausted FROM open_inv o LEFT JOIN exhausted e ON e.id = o.debtor_id
)
SELECT client_id,
       CAST(SUM(cents) AS DOUBLE) / 100 AS open_dollars,
       CAST(COALESCE(SUM(CASE WHEN is_exhausted THEN cents END), 0) AS DOUBLE) / 100 AS exhausted_dollars,
       CASE WHEN SUM(cents) = 0 OR SUM(cents) IS NULL THEN NULL
            ELSE 100.0 * COALESCE(SUM(CASE WHEN is_exhausted THEN cents END), 0) / SUM(cents) END AS exhausted_share_pct,
       COUNT(DISTINCT debtor_id) AS debtors,
       COUNT(DISTINCT CASE WHEN is_exhausted THEN debtor_id END) AS exhausted_debtors
FROM flagged
GROUP BY client_id
