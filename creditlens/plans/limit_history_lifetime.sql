-- Limit in force on each calendar date from onboarding to 2026-06-10, for
-- exhausted debtors that have lifetime open volume.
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
inv AS (SELECT DISTINCT * FROM invoices),
with_volume AS (
  SELECT DISTINCT t.id
  FROM ticks t JOIN inv i
    ON i.debtor_id = t.id AND i.approved_date IS NOT NULL AND i.approved_date < t.tick
   AND (i.paid_date IS NULL OR i.paid_date >= t.tick)
),
days AS (
  SELECT d.id, CAST(g.day AS DATE) AS snapshot_date
  FROM debtors d,
       LATERAL (SELECT unnest(generate_series(CAST(d.created_at AS DATE), DATE '2026-06-10', INTERVAL 1 DAY)) AS day) g
  WHERE d.id IN (SELECT id FROM with_volume)
),
ranked AS (
  SELECT x.id, x.snapshot_date, h.debtor_limit,
         ROW_NUMBER() OVER (PARTITION BY x.id, x.snapshot_date ORDER BY h.created_at DESC, h.debtor_limit DESC) AS rn
  FROM days x JOIN debtors_history h
    ON h.original_id = x.id AND h.debtor_limit IS NOT NULL AND CAST(h.created_at AS DATE) <= x.snapshot_date
)
SELECT id, snapshot_date, CAST(debtor_limit AS DOUBLE) / 100 AS debtor_limit FROM ranked WHERE rn = 1
