-- Open volume of each exhausted debtor at every daily tick since its
-- onboarding instant (time of day kept), up to 2026-06-10 00:00.
WITH exhausted AS (
  SELECT id, created_at FROM debtors
  WHERE status = 'active' AND debtor_limit IS NOT NULL AND debtor_limit <> 100
    AND approved_total >= debtor_limit
),
ticks AS (
  SELECT e.id, g.tick
  FROM exhausted e,
       LATERAL (SELECT unnest(generate_series(e.created_at, TIMESTAMP '2026-06-10 00:00:00', INTERVAL 1 DAY)) AS tick) g
),
inv AS (SELECT DISTINCT * FROM invoices)
SELECT t.id, CAST(t.tick AS DATE) AS snapshot_date,
       CAST(SUM(i.approved_accounts_receivable_amount) AS DOUBLE) / 100 AS approved_amount
FROM ticks t
JOIN inv i
  ON i.debtor_id = t.id
 AND i.approved_date IS NOT NULL AND i.approved_date < t.tick
 AND (i.paid_date IS NULL OR i.paid_date >= t.tick)
GROUP BY t.id, CAST(t.tick AS DATE)
