-- Runs of consecutive exhausted dates per debtor in the last 91 days.
WITH dates AS (
  SELECT CAST(d AS DATE) AS snapshot_date
  FROM unnest(generate_series(DATE '2026-06-10' - 90, DATE '2026-06-10', INTERVAL 1 DAY)) AS t(d)
),
inv AS (SELECT DISTINCT * FROM invoices),
vol AS (
  SELECT i.debtor_id AS id, s.snapshot_date,
         CAST(SUM(i.approved_accounts_receivable_amount) AS DOUBLE) / 100 AS approved_amount
  FROM dates s JOIN inv i
    ON i.approved_date IS NOT NULL AND i.approved_date < CAST(s.snapshot_date AS TIMESTAMP)
   AND (i.paid_date IS NULL OR i.paid_date >= CAST(s.snapshot_date AS TIMESTAMP))
  WHERE i.debtor_id IN (SELECT id FROM debtors WHERE status = 'active')
  GROUP BY i.debtor_id, s.snapshot_date
),
lim AS (
  SELECT original_id, snapshot_date, CAST(debtor_limit AS DOUBLE) / 100 AS debtor_limit FROM (
    SELECT h.original_id, s.snapshot_date, h.debtor_limit,
           ROW_NUMBER() OVER (PARTITION BY h.original_id, s.snapshot_date ORDER BY h.created_at DESC, h.debtor_limit DESC) AS rn
    FROM dates s JOIN debtors_history h
      ON h.debtor_limit IS NOT NULL AND h.original_id IS NOT NULL AND CAST(h.created_at AS DATE) <= s.snapshot_date
  ) WHERE rn = 1
),
joined AS (
  SELECT COALESCE(v.id, l.original_id) AS id, COALESCE(v.snapshot_date, l.snapshot_date) AS snapshot_date,
         COALESCE(v.approved_amount, 0.0) AS approved_amount, l.debtor_limit
  FROM vol v FULL OUTER JOIN lim l ON l.original_id = v.id AND l.snapshot_date = v.snapshot_date
),
flagged AS (SELECT *, COALESCE(approved_amount >= debtor_limit, FALSE) AS limit_exceed FROM joined),
evl AS (
  SELECT id, snapshot_date, approved_amount, debtor_limit, limit_exceed,
         CASE WHEN NOT limit_exceed AND COALESCE(LEAD(limit_exceed) OVER (PARTITION BY id ORDER BY snapshot_date), FALSE)
              THEN 1 ELSE 0 END AS breach_start
  FROM flagged
)
,
hits AS (
  SELECT *, snapshot_date - CAST(ROW_NUMBER() OVER (PARTITION BY id ORDER BY snapshot_date) AS INTEGER) AS island
  FROM evl WHERE limit_exceed
)
SELECT id, MIN(snapshot_date) AS start_date, MAX(snapshot_date) AS end_date, CAST(COUNT(*) AS INTEGER) AS days,
       MAX(approved_amount - debtor_limit) AS peak_excess, MAX(snapshot_date) = DATE '2026-06-10' AS open_at_end
FROM hits GROUP BY id, island
