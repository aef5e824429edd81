-- Per active debtor and Monday week over the 365 dates ending 2026-06-10:
-- peak open dollars, peak open volume over the limit in force (percent) and
-- days at or over the limit, over days with both an open balance and a limit.
WITH dates AS (
  SELECT CAST(d AS DATE) AS snapshot_date
  FROM unnest(generate_series(DATE '2026-06-10' - 364, DATE '2026-06-10', INTERVAL 1 DAY)) AS t(d)
),
inv AS (SELECT DISTINCT * FROM invoices),
vol AS (
  SELECT i.debtor_id AS id, s.snapshot_date,
         CAST(SUM(i.approved_accounts_receivable_amount) AS DOUBLE) / 100 AS approved_amount
  FROM dates s
  JOIN inv i
    ON i.approved_date IS NOT NULL
   AND i.approved_date < CAST(s.snapshot_date AS TIMESTAMP)
   AND (i.paid_date IS NULL OR i.paid_date >= CAST(s.snapshot_date AS TIMESTAMP))
  WHERE i.debtor_id IN (SELECT id FROM debtors WHERE status = 'active')
  GROUP BY i.debtor_id, s.snapshot_date
),
ranked AS (
  SELECT h.original_id, s.snapshot_date, h.debtor_limit,
         ROW_NUMBER() OVER (PARTITION BY h.original_id, s.snapshot_date
                            ORDER BY h.created_at DESC, h.debtor_limit DESC) AS rn
  FROM dates s
  JOIN debtors_history h
    ON h.debtor_limit IS NOT NULL AND h.original_id IS NOT NULL
   AND CAST(h.created_at AS DATE) <= s.snapshot_date
),
lim AS (SELECT original_id, snapshot_date, CAST(debtor_limit AS DOUBLE) / 100 AS debtor_limit FROM ranked WHERE rn = 1),
j AS (
  SELECT v.id, v.snapshot_date, v.approved_amount, l.debtor_limit,
         CAST(date_trunc('week', v.snapshot_date) AS DATE) AS week_start
  FROM vol v JOIN lim l ON l.original_id = v.id AND l.snapshot_date = v.snapshot_date
)
SELECT id, week_start,
       MAX(approved_amount) AS peak_open_dollars,
       100.0 * MAX(CASE WHEN debtor_limit = 0 THEN NULL ELSE approved_amount / debtor_limit END) AS peak_utilization_pct,
       COUNT(CASE WHEN approved_amount >= debtor_limit THEN 1 END) AS days_at_or_over_limit,
       COUNT(*) AS days
FROM j
GROUP BY id, week_start
