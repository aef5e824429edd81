-- Open dollars per debtor at 2026-06-10 00:00, split by complete days since approval.
WITH open_inv AS (
  SELECT DISTINCT id, debtor_id, approved_accounts_receivable_amount AS cents,
         (epoch_us(TIMESTAMP '2026-06-10 00:00:00') - epoch_us(approved_date)) // 86400000000 AS age
  FROM invoices
  WHERE approved_date IS NOT NULL AND approved_date < TIMESTAMP '2026-06-10 00:00:00'
    AND (paid_date IS NULL OR paid_date >= TIMESTAMP '2026-06-10 00:00:00')
)
SELECT debtor_id,
       COUNT(id) AS open_invoices,
       CAST(COALESCE(SUM(cents), 0) AS DOUBLE) / 100 AS open_dollars,
       CAST(COALESCE(SUM(CASE WHEN age BETWEEN 0 AND 30 THEN cents END), 0) AS DOUBLE) / 100 AS dollars_0_30,
       CAST(COALESCE(SUM(CASE WHEN age BETWEEN 31 AND 60 THEN cents END), 0) AS DOUBLE) / 100 AS dollars_31_60,
       CAST(COALESCE(SUM(CASE WHEN age BETWEEN 61 AND 90 THEN cents END), 0) AS DOUBLE) / 100 AS dollars_61_90,
       CAST(COALESCE(SUM(CASE WHEN age >= 91 THEN cents END), 0) AS DOUBLE) / 100 AS dollars_over_90
FROM open_inv
GROUP BY debtor_id
